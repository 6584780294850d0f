"""Reports on hand-made candles and trade ids, with answers worked out by hand."""

import datetime as dt

from candlelake.operators import candles, quality


def test_missing_trades(spark):
    rows = [("A", "1m", 1, 5), ("A", "1m", 1, 9), ("A", "1m", 12, 12), ("A", "1m", 3, 4), ("A", "1m", 13, 20),
            ("A", "5m", 10, 11), ("B", "1m", 7, 8), ("B", "1m", 7, 8), ("a", "1m", 30, 29), ("unknown", "1m", 1, 1),
            ("unknown", "1m", 9, 9), ("B", "1m", None, 90), ("B", "1m", -1, 2)]
    typed = spark.createDataFrame(rows, "symbol string, interval string, first_trade_id long, last_trade_id long")
    assert [tuple(r) for r in quality.missing_trades(typed).collect()] == [("A", 10, 11, 2)]


def test_market_breadth(spark):
    day, nan = dt.date(2026, 5, 10), float("nan")
    rows = [(day, 1, "BUSDT", 1.0, 2.0, 30.0), (day, 1, "AUSDT", 2.0, 1.0, 30.0), (day, 1, "CUSDT", nan, 1.0, nan),
            (day, 1, "DUSDT", 1.0, 1.0, 40.0 - 40.0), (day, 1, "EUSDT", None, 1.0, None), (day, 1, "USDTX", 1.0, 2.0, 99.0),
            (day, 2, "AUSDT", 1.0, 2.0, 0.0)]
    hourly = spark.createDataFrame(
        rows, "date date, hour int, symbol string, open double, close double, quote_volume double")
    assert sorted(tuple(r) for r in candles.market_breadth(hourly).collect()) == [
        (day, 1, 5, 1, 1, 1, 60.0, "AUSDT", 0.5), (day, 2, 1, 1, 0, 0, 0.0, "AUSDT", None)]


def test_a_gap_of_days_lists_every_minute(spark):
    start = dt.datetime(2026, 5, 10, 12)
    times = [start, start + dt.timedelta(minutes=1), start + dt.timedelta(minutes=5_000)]
    frame = spark.createDataFrame([("A", t) for t in times], "symbol string, kline_start_time timestamp")
    found = sorted(r["missing_start"] for r in candles.candle_gaps(frame).collect())
    assert found == [start + dt.timedelta(minutes=m) for m in range(2, 5_000)]
