"""Universe jobs: ticker snapshots to the subscribed symbol set, and the feed
restricted to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators import universe as U
from candlelake.operators.candles import feed_closes, final_candles
from candlelake.operators.candles import return_correlation as correlate_returns
from candlelake.operators.decode import typed_messages
from candlelake.operators.dedup import dedup_snapshots, silver_rows
from candlelake.plans.candles import CANDLES_CTE
from candlelake.plans.reference_sql import SILVER_SELECT, TYPED_MESSAGES
from candlelake.sources import TableSet, materialize, new_work_path


def _tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(tables_dir).tickers(spark)


_PRICE_SQL = (r"CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') "
              r"THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END")


def read_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed ticker snapshots with prices parsed as numbers."""
    return U.read_tickers(_tickers(spark, tables_dir))


READ_TICKERS_SQL = f"""
SELECT symbol, price AS price_text, {_PRICE_SQL} AS price, position, snapshot_time FROM ticker_prices
"""


def filter_quote_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker rows whose symbol contains USDT anywhere, case-sensitively."""
    return U.filter_quote_asset(_tickers(spark, tables_dir), "USDT")


FILTER_QUOTE_ASSET_SQL = """
SELECT symbol, price, position, snapshot_time FROM ticker_prices WHERE contains(symbol, 'USDT')
"""

_RANKED_CTE = f"""
_p AS (SELECT DISTINCT snapshot_time, symbol, position, {_PRICE_SQL} AS price
       FROM ticker_prices WHERE contains(symbol, 'USDT')),
_r AS (SELECT snapshot_time, symbol, price, position,
              CAST(row_number() OVER (PARTITION BY snapshot_time ORDER BY price DESC, position ASC) AS INTEGER) AS rank
       FROM _p WHERE price IS NOT NULL),
ranked AS (SELECT snapshot_time, rank, symbol, price FROM _r WHERE rank <= 100)"""


def top_symbols_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every snapshot, the 100 dearest USDT pairs by unit price."""
    return U.ranked_per_snapshot(_tickers(spark, tables_dir), 100, "USDT")


TOP_SYMBOLS_PER_SNAPSHOT_SQL = "WITH " + _RANKED_CTE + "\nSELECT * FROM ranked\n"


def label_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream names and subscription batches of every snapshot's ranked symbols."""
    ranked = U.ranked_per_snapshot(_tickers(spark, tables_dir), 100, "USDT")
    return U.label_streams(ranked, "1m", 50).select(
        "snapshot_time", "rank", "symbol", "stream", "batch_id")


LABEL_STREAMS_SQL = "WITH " + _RANKED_CTE + """
SELECT snapshot_time, rank, lower(symbol) AS symbol, lower(symbol) || '@kline_1m' AS stream,
       CAST((rank - 1) // 50 + 1 AS BIGINT) AS batch_id FROM ranked
"""

UNIVERSE_CTE = f"""
_latest AS (SELECT * FROM ticker_prices WHERE snapshot_time = (SELECT max(snapshot_time) FROM ticker_prices)),
_up AS (SELECT DISTINCT snapshot_time, symbol, position, {_PRICE_SQL} AS price
        FROM _latest WHERE contains(symbol, 'USDT')),
_ur AS (SELECT symbol, price,
               CAST(row_number() OVER (ORDER BY price DESC, position ASC) AS INTEGER) AS rank
        FROM _up WHERE price IS NOT NULL),
universe AS (SELECT lower(symbol) AS symbol, price, rank, lower(symbol) || '@kline_1m' AS stream,
                    CAST((rank - 1) // 50 + 1 AS BIGINT) AS batch_id FROM _ur WHERE rank <= 100)"""


def _universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.select_universe(_tickers(spark, tables_dir))


def select_symbol_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the current universe and write it as the feed client's table; read it back."""
    path = new_work_path(spark, "universe")
    _universe(spark, tables_dir).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SELECT_SYMBOL_UNIVERSE_SQL = "WITH " + UNIVERSE_CTE + "\nSELECT * FROM universe\n"


def universe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols entering or leaving the top-100 USDT universe between snapshots."""
    return U.universe_changes(_tickers(spark, tables_dir), 100, "USDT")


UNIVERSE_CHANGES_SQL = "WITH " + _RANKED_CTE + """,
_t AS (SELECT snapshot_time, lag(snapshot_time) OVER (ORDER BY snapshot_time) AS prev_time
       FROM (SELECT DISTINCT snapshot_time FROM ticker_prices)),
_pairs AS (SELECT * FROM _t WHERE prev_time IS NOT NULL)
SELECT p.snapshot_time, r.symbol, 'entered' AS change, r.rank AS new_rank
FROM _pairs p JOIN ranked r ON r.snapshot_time = p.snapshot_time
WHERE NOT EXISTS (SELECT 1 FROM ranked q WHERE q.snapshot_time = p.prev_time AND q.symbol = r.symbol)
UNION ALL
SELECT p.snapshot_time, q.symbol, 'left', CAST(NULL AS INTEGER)
FROM _pairs p JOIN ranked q ON q.snapshot_time = p.prev_time
WHERE NOT EXISTS (SELECT 1 FROM ranked r WHERE r.snapshot_time = p.snapshot_time AND r.symbol = q.symbol)
"""


def ticker_price_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker rows whose price cannot be read as a number, with the reason."""
    return U.price_rejects(_tickers(spark, tables_dir))


TICKER_PRICE_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT symbol, price, position, snapshot_time,
         CASE WHEN price IS NULL THEN 'missing'
              WHEN trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'empty'
              WHEN ({_PRICE_SQL}) IS NULL THEN 'unparseable' END AS reason
  FROM ticker_prices) WHERE reason IS NOT NULL
"""


def ticker_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's clean price series with the change since its previous snapshot."""
    return U.price_history(_tickers(spark, tables_dir))


TICKER_PRICE_HISTORY_SQL = f"""
WITH _c AS (SELECT DISTINCT symbol, snapshot_time, {_PRICE_SQL} AS price FROM ticker_prices),
_h AS (SELECT symbol, snapshot_time, price,
              lag(price) OVER (PARTITION BY symbol ORDER BY snapshot_time) AS prev_price
       FROM _c WHERE price IS NOT NULL)
SELECT *, CASE WHEN prev_price <> 0 THEN (price - prev_price) / prev_price END AS pct_change FROM _h
"""


def restrict_to_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages of the current universe's 1-minute candles."""
    typed = typed_messages(TableSet(tables_dir).topic(spark))
    kept = U.restrict_to_universe(typed, _universe(spark, tables_dir), "1m")
    return kept.select("partition", "offset", "symbol", "event_time")


RESTRICT_TO_UNIVERSE_SQL = "WITH " + TYPED_MESSAGES + "," + UNIVERSE_CTE + """
SELECT "partition", "offset", symbol, event_time FROM typed
WHERE "interval" = '1m' AND lower(symbol) IN (SELECT symbol FROM universe)
"""


def universe_without_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe symbols for which the topic holds no 1-minute messages."""
    typed = typed_messages(TableSet(tables_dir).topic(spark))
    return U.universe_without_feed(typed, _universe(spark, tables_dir), "1m")


UNIVERSE_WITHOUT_FEED_SQL = "WITH " + TYPED_MESSAGES + "," + UNIVERSE_CTE + """
SELECT symbol, rank FROM universe u
WHERE NOT EXISTS (SELECT 1 FROM typed WHERE "interval" = '1m' AND lower(typed.symbol) = u.symbol)
"""


def universe_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of the universe's 1-minute candles only, as the subscription would build it."""
    typed = typed_messages(TableSet(tables_dir).topic(spark))
    kept = U.restrict_to_universe(typed, _universe(spark, tables_dir), "1m")
    return silver_rows(dedup_snapshots(kept))


UNIVERSE_SILVER_SQL = "WITH " + TYPED_MESSAGES + "," + UNIVERSE_CTE + """
SELECT """ + SILVER_SELECT + """ FROM typed
WHERE "interval" = '1m' AND lower(symbol) IN (SELECT symbol FROM universe)
QUALIFY row_number() OVER (PARTITION BY event_time, symbol ORDER BY "timestamp", "partition", "offset") = 1
"""


def messages_in_valid_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages of one-minute candles whose symbol was in the universe in force when they arrived."""
    tables = TableSet(tables_dir)
    typed = typed_messages(tables.topic(spark)).where(F.col("interval") == "1m")
    return U.in_valid_universe(typed, tables.tickers(spark)).select(
        "partition", "offset", "symbol", "event_time", "snapshot_time", "rank")


MESSAGES_IN_VALID_UNIVERSE_SQL = "WITH " + TYPED_MESSAGES + "," + _RANKED_CTE + """,
_times AS (SELECT DISTINCT snapshot_time FROM ticker_prices),
_held AS (SELECT snapshot_time, lead(snapshot_time) OVER (ORDER BY snapshot_time) AS until FROM _times),
_lower AS (SELECT snapshot_time, lower(symbol) AS name, min(rank) AS rank FROM ranked GROUP BY ALL)
SELECT t."partition", t."offset", t.symbol, t.event_time, h.snapshot_time, l.rank
FROM typed t JOIN _held h ON t."timestamp" >= h.snapshot_time AND (h.until IS NULL OR t."timestamp" < h.until)
JOIN _lower l ON l.snapshot_time = h.snapshot_time AND l.name = lower(t.symbol) WHERE t."interval" = '1m'
"""


def ticker_feed_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed ticker price beside the feed's newest finished one-minute close at that time."""
    tables = TableSet(tables_dir)
    # Stored, because the join reads them twice and they come from the whole topic.
    closes = materialize(spark, feed_closes(final_candles(typed_messages(tables.topic(spark)))), "feed-closes")
    return U.price_gaps(U.price_history(tables.tickers(spark)), closes)


TICKER_FEED_PRICE_GAP_SQL = "WITH " + CANDLES_CTE + f""",
_tick AS (SELECT DISTINCT symbol, snapshot_time, {_PRICE_SQL} AS price FROM ticker_prices),
_fin AS (SELECT lower(symbol) AS name, kline_start_time, close_price FROM c1
         WHERE is_final AND close_price > 0 AND isfinite(close_price)
         QUALIFY row_number() OVER (PARTITION BY lower(symbol), kline_start_time ORDER BY symbol COLLATE "binary") = 1)
SELECT t.symbol, t.snapshot_time, t.price, f.kline_start_time, f.close_price,
       CAST(floor((epoch_us(t.snapshot_time) - epoch_us(f.kline_start_time)) / 1000000.0) AS BIGINT) - 60 AS age_seconds,
       (t.price - f.close_price) / f.close_price AS gap
FROM _tick t LEFT JOIN _fin f ON f.name = lower(t.symbol)
  AND f.kline_start_time + INTERVAL 1 MINUTE <= t.snapshot_time
WHERE t.price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.symbol, t.snapshot_time ORDER BY f.kline_start_time DESC NULLS LAST) = 1
"""


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the one-minute returns of every two universe symbols move together."""
    typed = U.restrict_to_universe(typed_messages(TableSet(tables_dir).topic(spark)), _universe(spark, tables_dir))
    return correlate_returns(final_candles(typed))


RETURN_CORRELATION_SQL = "WITH " + CANDLES_CTE + "," + UNIVERSE_CTE + """,
_c AS (SELECT symbol, kline_start_time, close_price FROM c1 WHERE close_price > 0 AND isfinite(close_price)
         AND lower(symbol) IN (SELECT symbol FROM universe)),
_r AS (SELECT symbol, kline_start_time,
         CASE WHEN epoch(kline_start_time) - epoch(lag(kline_start_time) OVER w) = 60
              THEN ln(close_price / lag(close_price) OVER w) END AS ret
       FROM _c WINDOW w AS (PARTITION BY symbol ORDER BY kline_start_time)),
_pairs AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.ret AS x, b.ret AS y
           FROM _r a JOIN _r b ON a.kline_start_time = b.kline_start_time
             AND encode(a.symbol) < encode(b.symbol) WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL)
SELECT symbol_a, symbol_b, count(*) AS minutes,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM _pairs GROUP BY symbol_a, symbol_b HAVING count(*) >= 10
"""
