"""Streams that follow each key across batches and restarts; the messages are made up."""

import datetime as dt
import random

from candlelake.operators.decode import typed_messages
from candlelake.schemas import SILVER_COLUMNS
from candlelake.sources import read_topic_stream
from candlelake.streaming import implausible_rows, start_trade_orphans, trade_orphans
from tests.kline_rows import kline, topic

NOON = 1778414400000


def stream(spark, folder):
    return read_topic_stream(spark, folder, schema=spark.read.parquet(folder).schema)


def test_orphans_are_reported_once_after_their_deadline(spark, tmp_path):
    folder, at = str(tmp_path / "topic"), lambda minute: NOON + minute * 60_000
    steps = [[kline(symbol="open", E=at(0)), kline(symbol="both", E=at(0)), kline(symbol="first", E=at(0), x=True)],
             [kline(symbol="both", E=at(0), x=True), kline(symbol="first", E=at(0)), kline(symbol="open", E=at(0))],
             [kline(symbol="next", E=at(5))],
             [kline(symbol="open", E=at(0)), kline(symbol="last", E=at(5) + 30_000)]]
    for messages in steps:
        topic(spark, messages).coalesce(1).write.mode("append").parquet(folder)
        orphans = trade_orphans(stream(spark, folder))
        start_trade_orphans(orphans, str(tmp_path / "orphans"), str(tmp_path / "offsets"),
                            available_now=True).awaitTermination()
    found = spark.read.parquet(str(tmp_path / "orphans")).collect()
    assert [(r.symbol, r.event_time) for r in found] == [("open", dt.datetime(2026, 5, 10, 19))]
    assert found[0].due_batch > 1


# Made-up messages, most of them deliberately broken.
ODD_MESSAGES = [
    kline(), kline(x=True), kline(E=0), kline(E=99999999999999), kline(symbol=5), kline(o=1.5), kline(x="yes"),
    kline(f=10**30), kline(n="3"), {**kline(), "E": None}, {**kline(), "E": "1778414400123"}, {**kline(), "k": None},
    {**kline(), "k": [1]}, {"s": "ABCUSDT"}, {"E": 1778414400123}, "[1]", "{}", "", None, '{"E":1778414400123} x',
    '{"E":1778414400123,"s":"ABCUSDT","k":{"o":"1.5}', '{"E":1778414400123,"s":"ABCUSDT","k":{"o":1.5.5}}']


def test_some_columns_are_decoded_as_all_are(spark):
    messages = topic(spark, ODD_MESSAGES)
    every = typed_messages(messages)
    for columns in (["event_time", "symbol", "is_kline_closed"], ["event_time"], ["open_price"], ["date", "symbol"]):
        wanted = every.select("offset", *columns).orderBy("offset").collect()
        assert typed_messages(messages, columns=columns).select("offset", *columns).orderBy("offset").collect() == wanted


def test_times_are_tested_before_the_other_fields_are_read(spark, capsys):
    messages = topic(spark, ODD_MESSAGES)
    left_out = implausible_rows(messages)
    every = typed_messages(messages).select(*SILVER_COLUMNS)
    wanted = every.where("coalesce(year(event_time) not between 2000 and 2099, true)")
    assert wanted.count() > 5
    assert left_out.exceptAll(wanted).count() == wanted.exceptAll(left_out).count() == 0
    left_out.explain()
    # Two parsing steps: one for the times of all messages, one for what is left.
    assert capsys.readouterr().out.count("Generate explode") == 2
