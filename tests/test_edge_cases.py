"""Edge cases of decoding, defaults, times, dedup and gold conformance on hand-built rows."""

import datetime as dt

from candlelake.operators import gold as G
from candlelake.operators.decode import decode_kline, read_values, typed_messages
from candlelake.operators.dedup import dedup_snapshots
from candlelake.plans.silver import silver_frame
from tests.kline_rows import kline, topic


def _one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_unreadable_text_becomes_one_default_row(spark):
    df = silver_frame(topic(spark, ["not json", "not json"]))
    row = _one(df)
    assert row.symbol == "unknown" and row.event_type == "unknown"
    assert row.date == dt.date(1970, 1, 1) and row.hour == 8
    assert row.first_trade_id == -1 and row.is_kline_closed is False and row.open_price == 0.0


def test_null_kline_takes_defaults(spark):
    msg = {"e": "kline", "E": 1778414400123, "s": "ABCUSDT", "k": None}
    row = _one(silver_frame(topic(spark, [msg])))
    assert row.symbol == "ABCUSDT" and row.interval == "unknown" and row.kline_symbol == "unknown"
    assert row.number_of_trades == 0 and row.last_trade_id == -1 and row.ignore_field == 0.0


def test_case_colliding_keys_reach_their_own_columns(spark):
    msg = kline(E=1778414400999, t=1778414400000, s="lower", l="1.1", L=77, v="5", V="2", q="9", Q="4")
    msg["e"] = "kline"
    row = _one(decode_kline(read_values(topic(spark, [msg]))))
    assert row.event_type == "kline" and row.event_time_ms == 1778414400999
    assert row.kline_start_ms == 1778414400000 and row.kline_close_ms == 1778414459999
    assert row.low_price == "1.1" and row.last_trade_id == 77
    assert row.base_asset_volume == "5" and row.taker_buy_base_asset_volume == "2"
    assert row.quote_asset_volume == "9" and row.taker_buy_quote_asset_volume == "4"


def test_unknown_keys_ignored_and_wrong_types_null(spark):
    msg = kline(extra="x", n="3", x="true")
    msg["E"] = "1778414400123"
    msg["zzz"] = {"nested": 1}
    row = _one(decode_kline(read_values(topic(spark, [msg]))))
    assert row.event_time_ms is None and row.number_of_trades is None and row.is_kline_closed is None


def test_missing_price_defaults_before_cast(spark):
    rows = silver_frame(topic(spark, [kline(symbol="A", o=None), kline(symbol="B", o="abc"),
                                      kline(symbol="C", o=" 1.234E+02 "), kline(symbol="D", o="1,234.5"),
                                      kline(symbol="E", o="NaN")])).collect()
    by = {r.symbol: r.open_price for r in rows}
    assert by["A"] == 0.0 and by["B"] is None and by["C"] == 123.4 and by["D"] is None
    assert by["E"] != by["E"]


def test_missing_trade_id_and_flag(spark):
    row = _one(silver_frame(topic(spark, [kline(f=None, x=None)])))
    assert row.first_trade_id == -1 and row.is_kline_closed is False
    assert G.state_tracks(silver_frame(topic(spark, [kline(f=None, x=None)]))).count() == 0


def test_close_time_drops_milliseconds(spark):
    row = _one(silver_frame(topic(spark, [kline(E=1704110459999, t=1704110400000)])))
    local = _one(G.data_tracks(silver_frame(topic(spark, [kline(E=1704110459999, t=1704110400000, x=True)]))))
    assert row.kline_close_time.second == 59
    assert local.kline_close_time == dt.datetime(2024, 1, 1, 19, 0, 59)


def test_negative_epoch_rounds_down(spark):
    row = _one(typed_messages(topic(spark, [kline(E=-1500, t=-60000)])))
    assert row.event_time == dt.datetime(1969, 12, 31, 23, 59, 58)


def test_local_hour_boundaries(spark):
    rows = silver_frame(topic(spark, [kline(symbol="A", E=1704128399999),
                                      kline(symbol="B", E=1704128400000)])).collect()
    by = {r.symbol: (r.date, r.hour) for r in rows}
    assert by["A"] == (dt.date(2024, 1, 1), 23) and by["B"] == (dt.date(2024, 1, 2), 0)


def test_same_second_open_then_closed(spark):
    df = topic(spark, [kline(E=1778414400100, x=False), kline(E=1778414400900, x=True)])
    first = _one(silver_frame(df, keep="first"))
    closed = _one(silver_frame(df, keep="closed"))
    assert first.is_kline_closed is False and closed.is_kline_closed is True


def test_two_symbols_same_second_both_kept(spark):
    df = topic(spark, [kline(symbol="A", E=1778414400100), kline(symbol="B", E=1778414400100)])
    assert silver_frame(df).count() == 2


def test_dedup_is_idempotent(spark):
    msgs = [kline(symbol=s, E=1778414400000 + 250 * i, x=i % 3 == 0) for i in range(12) for s in "AB"]
    typed = typed_messages(topic(spark, msgs))
    once = dedup_snapshots(typed)
    twice = dedup_snapshots(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_long_symbol_rejected_from_gold_with_reason(spark):
    symbol = "S" * 21
    silver = silver_frame(topic(spark, [kline(symbol=symbol, x=True)]))
    assert silver.count() == 1
    for table in ("STATE_TRACKS", "TRADE_TRACKS", "DATA_TRACKS"):
        accepted, rejected = G.conform(G.BUILDERS[table](silver), table)
        assert accepted.count() == 0
        assert _one(rejected).reason == "symbol_too_long"


def test_symbol_length_counts_code_points(spark):
    symbol = "币" * 20
    silver = silver_frame(topic(spark, [kline(symbol=symbol, x=True)]))
    accepted, rejected = G.conform(G.state_tracks(silver), "STATE_TRACKS")
    assert accepted.count() == 1 and rejected.count() == 0


def test_key_appended_twice_is_one_violation(spark):
    silver = silver_frame(topic(spark, [kline(x=True)]))
    state = G.state_tracks(silver)
    row = _one(G.primary_key_violations(state.unionByName(state)))
    assert row.row_count == 2


def test_results_do_not_depend_on_session_time_zone(spark):
    msgs = [kline(symbol="A", E=1778433605000, x=True), kline(symbol="B", E=0)]
    rows = {}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            silver = silver_frame(topic(spark, msgs))
            rows[zone] = sorted((r.symbol, r.date, r.hour) for r in silver.collect()), \
                sorted((r.symbol, r.event_time) for r in G.state_tracks(silver).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows["UTC"] == rows["America/New_York"] == rows["Asia/Tokyo"]
    assert ("A", dt.datetime(2026, 5, 11, 0, 20, 5)) in rows["UTC"][1]


def test_results_do_not_depend_on_ansi_mode(spark):
    msgs = [kline(symbol="A", o="abc"), kline(symbol="B", E=9999999999999), "[1, 2]", ""]
    out = {}
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            out[ansi] = sorted(silver_frame(topic(spark, msgs)).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert out["true"] == out["false"]
    assert len(out["true"]) == 3
