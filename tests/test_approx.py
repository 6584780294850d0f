"""Approximate aggregates stay within their stated error of exact DuckDB answers."""

import bisect
import math

from candlelake.plans import candles, quality
from candlelake.plans.reference_sql import SILVER_CTE, TYPED_MESSAGES
from tests.duckdb_check import duckdb_rows


def _within_rank(values, got, p, tolerance=0.01):
    """True when ``got`` is a value whose rank lies within 1% of n from ceil(p * n)."""
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(p * n))
    slack = max(1, math.ceil(tolerance * n))
    lo, hi = max(1, target - slack), min(n, target + slack)
    return values[lo - 1] <= got <= values[hi - 1]


def test_close_quantiles_rank_error(spark, sf001):
    got = {r.symbol: r for r in candles.approx_close_quantiles(spark, sf001).collect()}
    exact = candles.final_candles(spark, sf001).where("interval = '1m' AND close_price IS NOT NULL")
    closes = {}
    for r in exact.select("symbol", "close_price").collect():
        closes.setdefault(r.symbol, []).append(r.close_price)
    assert set(got) == set(closes)
    for sym, vals in closes.items():
        assert got[sym].candles == len(vals)
        for p, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _within_rank(vals, getattr(got[sym], name), p), (sym, name)


def test_feed_lag_percentiles_rank_error(spark, sf001):
    got = {(r.date, r.hour): r for r in candles.feed_lag_percentiles(spark, sf001).collect()}
    sql = "WITH " + TYPED_MESSAGES + """
    SELECT CAST(timezone('Asia/Ho_Chi_Minh', to_timestamp((event_time_ms - (((event_time_ms % 1000) + 1000) % 1000)) // 1000)) AS DATE),
           CAST(hour(timezone('Asia/Ho_Chi_Minh', to_timestamp((event_time_ms - (((event_time_ms % 1000) + 1000) % 1000)) // 1000))) AS INTEGER),
           epoch_ms("timestamp") - event_time_ms
    FROM _raw WHERE event_time_ms IS NOT NULL"""
    _, rows = duckdb_rows(sql, sf001)
    lags = {}
    for d, h, lag in rows:
        lags.setdefault((d, h), []).append(lag)
    assert set(got) == set(lags)
    for key, vals in lags.items():
        assert got[key].messages == len(vals)
        for p, name in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert _within_rank(vals, getattr(got[key], name), p), (key, name)


def test_distinct_symbols_within_five_percent(spark, odd):
    got = {(r.date, r.hour): r for r in candles.approx_distinct_symbols_hour(spark, odd).collect()}
    _, rows = duckdb_rows("WITH " + SILVER_CTE + """
        SELECT date, hour, count(DISTINCT symbol), count(*) FROM silver GROUP BY ALL""", odd)
    assert len(got) == len(rows)
    for d, h, symbols, n in rows:
        assert got[(d, h)].rows == n
        assert abs(got[(d, h)].symbols - symbols) <= 0.05 * symbols


def test_lag_of_the_last_day_is_within_a_thousandth(spark, sf001):
    _, rows = duckdb_rows(quality.FEED_LAG_LAST_DAY_EXACT, sf001)
    exact = {(date, hour): lags for date, hour, lags in rows}
    got = quality.feed_lag_last_day(spark, sf001).collect()
    assert len(got) == len(exact) > 20
    for r in got:
        lags = exact[r.date, r.hour]
        assert r.messages == len(lags)
        for value, share in ((r.p50_ms, 0.5), (r.p95_ms, 0.95), (r.p99_ms, 0.99)):
            rank, room = math.ceil(share * len(lags)), max(1, len(lags) // 1000)
            assert bisect.bisect_left(lags, value) + 1 <= rank + room
            assert bisect.bisect_right(lags, value) >= rank - room and value in lags
