"""Universe and frame edge cases on hand-built rows (symbols and prices are made up for the tests)."""

import datetime as dt

from candlelake.operators import frames as FR
from candlelake.operators import universe as U

SNAP = dt.datetime(2026, 5, 10, 12, 0)
TICKERS = "symbol string, price string, position long, snapshot_time timestamp"


def test_quote_asset_is_a_case_sensitive_substring(spark):
    df = spark.createDataFrame([("USDTXYZ", "1", 0, SNAP), ("xyzusdt", "1", 1, SNAP),
                                ("AUSDTB", "1", 2, SNAP), ("ABTC", "1", 3, SNAP)], TICKERS)
    assert sorted(r.symbol for r in U.filter_quote_asset(df).collect()) == ["AUSDTB", "USDTXYZ"]


def test_prices_compare_as_numbers_and_ties_keep_list_order(spark):
    df = spark.createDataFrame([("AUSDT", "9.5", 0, SNAP), ("BUSDT", "100", 1, SNAP),
                                ("CUSDT", " 1.0E+2 ", 2, SNAP), ("DUSDT", "abc", 3, SNAP),
                                ("BUSDT", "100", 1, SNAP)], TICKERS)
    ranked = [(r.rank, r.symbol) for r in U.ranked_per_snapshot(df).orderBy("rank").collect()]
    assert ranked == [(1, "BUSDT"), (2, "CUSDT"), (3, "AUSDT")]


def test_subscription_batches_of_fifty(spark):
    rows = [(f"P{i:03d}USDT", str(1000 - i), i, SNAP) for i in range(120)]
    universe = U.select_universe(spark.createDataFrame(rows, TICKERS)).collect()
    by_rank = {r.rank: r for r in universe}
    assert len(universe) == 100
    assert by_rank[50].batch_id == 1 and by_rank[51].batch_id == 2 and by_rank[100].batch_id == 2
    assert by_rank[1].stream == "p000usdt@kline_1m" and by_rank[1].symbol == "p000usdt"


def test_latest_snapshot_only(spark):
    later = SNAP + dt.timedelta(minutes=5)
    df = spark.createDataFrame([("AUSDT", "5", 0, SNAP), ("BUSDT", "7", 0, later)], TICKERS)
    assert [r.symbol for r in U.select_universe(df).collect()] == ["busdt"]


def test_universe_changes_skip_missing_snapshots(spark):
    t1, t2 = SNAP, SNAP + dt.timedelta(hours=2)
    df = spark.createDataFrame([("AUSDT", "5", 0, t1), ("BUSDT", "4", 1, t1),
                                ("AUSDT", "5", 0, t2), ("CUSDT", "9", 1, t2)], TICKERS)
    got = sorted((r.symbol, r.change, r.new_rank) for r in U.universe_changes(df).collect())
    assert got == [("BUSDT", "left", None), ("CUSDT", "entered", 1)]


def test_kline_frames_need_a_top_level_k(spark):
    # Made-up socket frames for the test.
    payloads = ['{"result":null,"id":1}', '{"e":"kline","k":null}', '{"stream":"x","data":{"k":{}}}',
                'ping', '', '{"k":1}', '{"K":{}}', '{"error":{"code":1}}', '[{"k":1}]']
    df = spark.createDataFrame([(i, 7, SNAP, p) for i, p in enumerate(payloads)],
                               "frame_id long, connection_id long, received_at timestamp, payload string")
    kept = sorted(r.frame_id for r in FR.kline_frames(df).collect())
    kinds = {r.frame_id: r.kind for r in FR.quarantined_frames(df).collect()}
    assert kept == [1, 5]
    assert kinds == {0: "reply", 2: "wrapped", 3: "not_json", 4: "not_json", 6: "other",
                     7: "error", 8: "not_json"}


def test_top_symbols_over_one_list_or_per_group(spark):
    later = SNAP + dt.timedelta(minutes=5)
    df = spark.createDataFrame([("AUSDT", "5", 0, SNAP), ("BUSDT", "7", 1, SNAP),
                                ("CUSDT", "6", 0, later), ("DBTC", "9", 1, later)], TICKERS)
    flat = [(r.rank, r.symbol) for r in U.top_symbols(df, n=2).orderBy("rank").collect()]
    assert flat == [(1, "BUSDT"), (2, "CUSDT")]
    grouped = sorted((r.snapshot_time, r.rank, r.symbol) for r in U.top_symbols(df, n=1, per="snapshot_time").collect())
    assert grouped == [(SNAP, 1, "BUSDT"), (later, 1, "CUSDT")]
