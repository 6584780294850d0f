"""Building blocks of the DuckDB reference SQL used to test the jobs.

Each job's reference SQL (a ``*_SQL`` constant beside the job) reads the raw
tables as views named ``kline_records``, ``ticker_prices``, ``socket_frames``
and ``load_runs`` and states, independently of Spark, what the job returns.
"""

# Typed messages: every topic message decoded, defaulted, cast and dated,
# with its position and broker time.  Shared by the silver-based references.
TYPED_MESSAGES_CTE = r"""
_text AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS value_text FROM kline_records
),
_obj AS (
  SELECT *, CASE WHEN json_valid(value_text) AND json_type(value_text) = 'OBJECT'
                 THEN value_text::JSON END AS j
  FROM _text
),
_raw AS (
  SELECT "partition", "offset", "timestamp", value_text,
    CASE WHEN json_type(j, '$.e') = 'VARCHAR' THEN json_extract_string(j, '$.e') END AS event_type,
    CASE WHEN json_type(j, '$.E') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.E') AS BIGINT) END AS event_time_ms,
    CASE WHEN json_type(j, '$.s') = 'VARCHAR' THEN json_extract_string(j, '$.s') END AS symbol,
    CASE WHEN json_type(j, '$.k.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.k.t') AS BIGINT) END AS kline_start_ms,
    CASE WHEN json_type(j, '$.k.T') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.k.T') AS BIGINT) END AS kline_close_ms,
    CASE WHEN json_type(j, '$.k.s') = 'VARCHAR' THEN json_extract_string(j, '$.k.s') END AS kline_symbol,
    CASE WHEN json_type(j, '$.k.i') = 'VARCHAR' THEN json_extract_string(j, '$.k.i') END AS "interval",
    CASE WHEN json_type(j, '$.k.f') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.k.f') AS BIGINT) END AS first_trade_id,
    CASE WHEN json_type(j, '$.k.L') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.k.L') AS BIGINT) END AS last_trade_id,
    CASE WHEN json_type(j, '$.k.o') = 'VARCHAR' THEN json_extract_string(j, '$.k.o') END AS open_price,
    CASE WHEN json_type(j, '$.k.c') = 'VARCHAR' THEN json_extract_string(j, '$.k.c') END AS close_price,
    CASE WHEN json_type(j, '$.k.h') = 'VARCHAR' THEN json_extract_string(j, '$.k.h') END AS high_price,
    CASE WHEN json_type(j, '$.k.l') = 'VARCHAR' THEN json_extract_string(j, '$.k.l') END AS low_price,
    CASE WHEN json_type(j, '$.k.v') = 'VARCHAR' THEN json_extract_string(j, '$.k.v') END AS base_asset_volume,
    CASE WHEN json_type(j, '$.k.n') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.k.n') AS BIGINT) END AS number_of_trades,
    CASE WHEN json_type(j, '$.k.x') = 'BOOLEAN' THEN json_extract(j, '$.k.x')::BOOLEAN END AS is_kline_closed,
    CASE WHEN json_type(j, '$.k.q') = 'VARCHAR' THEN json_extract_string(j, '$.k.q') END AS quote_asset_volume,
    CASE WHEN json_type(j, '$.k.V') = 'VARCHAR' THEN json_extract_string(j, '$.k.V') END AS taker_buy_base_asset_volume,
    CASE WHEN json_type(j, '$.k.Q') = 'VARCHAR' THEN json_extract_string(j, '$.k.Q') END AS taker_buy_quote_asset_volume,
    CASE WHEN json_type(j, '$.k.B') = 'VARCHAR' THEN json_extract_string(j, '$.k.B') END AS ignore_field
  FROM _obj
),
_filled AS (
  SELECT "partition", "offset", "timestamp",
    coalesce(event_type, 'unknown') AS event_type,
    coalesce(event_time_ms, 0) AS event_time_ms,
    coalesce(symbol, 'unknown') AS symbol,
    coalesce(kline_start_ms, 0) AS kline_start_ms,
    coalesce(kline_close_ms, 0) AS kline_close_ms,
    coalesce(kline_symbol, 'unknown') AS kline_symbol,
    coalesce("interval", 'unknown') AS "interval",
    coalesce(first_trade_id, -1) AS first_trade_id,
    coalesce(last_trade_id, -1) AS last_trade_id,
    coalesce(open_price, '0.0') AS open_price,
    coalesce(close_price, '0.0') AS close_price,
    coalesce(high_price, '0.0') AS high_price,
    coalesce(low_price, '0.0') AS low_price,
    coalesce(base_asset_volume, '0.0') AS base_asset_volume,
    coalesce(number_of_trades, 0) AS number_of_trades,
    coalesce(is_kline_closed, false) AS is_kline_closed,
    coalesce(quote_asset_volume, '0.0') AS quote_asset_volume,
    coalesce(taker_buy_base_asset_volume, '0.0') AS taker_buy_base_asset_volume,
    coalesce(taker_buy_quote_asset_volume, '0.0') AS taker_buy_quote_asset_volume,
    coalesce(ignore_field, '0.0') AS ignore_field
  FROM _raw
),
_typed0 AS (
  SELECT "partition", "offset", "timestamp", event_type,
    to_timestamp((event_time_ms - (((event_time_ms % 1000) + 1000) % 1000)) // 1000) AS event_time,
    symbol,
    to_timestamp((kline_start_ms - (((kline_start_ms % 1000) + 1000) % 1000)) // 1000) AS kline_start_time,
    to_timestamp((kline_close_ms - (((kline_close_ms % 1000) + 1000) % 1000)) // 1000) AS kline_close_time,
    kline_symbol, "interval", first_trade_id, last_trade_id,
    {num(open_price)} AS open_price,
    {num(close_price)} AS close_price,
    {num(high_price)} AS high_price,
    {num(low_price)} AS low_price,
    {num(base_asset_volume)} AS base_asset_volume,
    number_of_trades, is_kline_closed,
    {num(quote_asset_volume)} AS quote_asset_volume,
    {num(taker_buy_base_asset_volume)} AS taker_buy_base_asset_volume,
    {num(taker_buy_quote_asset_volume)} AS taker_buy_quote_asset_volume,
    {num(ignore_field)} AS ignore_field
  FROM _filled
),
typed AS (
  SELECT *, CAST(timezone('Asia/Ho_Chi_Minh', event_time) AS DATE) AS date,
         CAST(hour(timezone('Asia/Ho_Chi_Minh', event_time)) AS INTEGER) AS hour
  FROM _typed0
)"""

_NUM = (r"CASE WHEN regexp_full_match({c}, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*') "
        r"THEN TRY_CAST(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END")


def _expand(cte: str) -> str:
    out = cte
    for c in ["open_price", "close_price", "high_price", "low_price", "base_asset_volume",
              "quote_asset_volume", "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume",
              "ignore_field"]:
        out = out.replace("{num(" + c + ")}", _NUM.format(c=c))
    return out


TYPED_MESSAGES = _expand(TYPED_MESSAGES_CTE)

SILVER_SELECT = """event_type, event_time, symbol, kline_start_time, kline_close_time, kline_symbol,
  "interval", first_trade_id, last_trade_id, open_price, close_price, high_price, low_price,
  base_asset_volume, number_of_trades, is_kline_closed, quote_asset_volume,
  taker_buy_base_asset_volume, taker_buy_quote_asset_volume, ignore_field, date, hour"""

# Silver: one row per (event_time, symbol), the earliest-arriving message.
SILVER_CTE = TYPED_MESSAGES + """,
silver AS (
  SELECT """ + SILVER_SELECT + """ FROM typed
  QUALIFY row_number() OVER (PARTITION BY event_time, symbol
                             ORDER BY "timestamp", "partition", "offset") = 1
)"""

# The decimal-text test of the silver job, as DuckDB SQL over a column name.
def num_sql(col: str) -> str:
    return _NUM.format(c=col)


def local_ntz_sql(col: str) -> str:
    """DuckDB: an instant as Asia/Ho_Chi_Minh wall-clock time."""
    return f"timezone('Asia/Ho_Chi_Minh', {col})"


def double_text_sql(col: str) -> str:
    """DuckDB: a double as the shortest text that reads back as the same value."""
    return f"CASE WHEN {col} = 0 THEN '0.0' ELSE CAST({col} AS VARCHAR) END"
