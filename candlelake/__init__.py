"""candlelake: a Spark-native lake for 1-minute market candlesticks ("klines").

Raw exchange data lands in three places: ticker price snapshots, the text
frames a feed client receives, and a message topic of candle updates.  The
package turns that into

* a symbol universe (the dearest USDT pairs and their stream names),
* a bronze topic of kline messages,
* a silver table of typed, deduplicated candle snapshots partitioned by local
  date and hour, built in batch or with Structured Streaming,
* three gold star-schema tables (STATE_TRACKS, TRADE_TRACKS, DATA_TRACKS),
  loaded hour by hour with conformance checks,

plus candle analytics and data-quality reports over the same tables.  Every
function takes and returns Spark DataFrames; I/O sits at the edges in
``candlelake.sources`` and ``candlelake.plans``.
"""

LOCAL_TZ = "Asia/Ho_Chi_Minh"
