"""Text that only looks like a message, long frames, long windows and repeated merges; rows are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from candlelake.functions import compact_json, double_to_text, has_top_level_key, is_json_object
from candlelake.operators.decode import decode_kline, raw_fields, typed_messages
from candlelake.operators.frames import quarantined_frames
from candlelake.operators.quality import split_quarantine
from tests.kline_rows import kline, topic


def test_only_one_plain_object_counts(spark):
    good = ['{"k":1}', ' {"k": null, "s": "é"} ', "{}"]
    bad = ['{"k":1} xyz', '{"k":1}{"k":2}', '{"k":1},{"k":2}', "{'k':1}", "[1]", "null", "", "1", '{"k":', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = rows.select("t", is_json_object(F.col("t")).alias("is"), has_top_level_key(F.col("t"), "k").alias("k"))
    for r in got.collect():
        assert r["is"] == (r["t"] in good), r
        assert r["k"] == (r["t"] in good[:2]), r
    decoded = decode_kline(rows, text_col="t", keep=["t"])
    named = [c for c in decoded.columns if c != "t"]
    full = decode_kline(spark.createDataFrame([('{"s":"A","E":5} x',), ('{"s":"A","E":5}',)], "t string"),
                        text_col="t", keep=["t"]).collect()
    assert [sum(r[c] is not None for c in named) for r in full] == [0, 2]


def test_long_strings_are_compacted(spark):
    frame = json.dumps({"k": {"B": 'a "quoted" \\ word ' * 3000}}, indent=2)
    got = spark.createDataFrame([(frame,)], "t string").select(compact_json(F.col("t"))).first()[0]
    assert json.loads(got) == json.loads(frame) and "\n" not in got


def test_text_after_the_object_is_no_object(spark):
    texts = ['{"k":1}]', '{"k":1}] x', '{"k":1}}', '{"k":1},{"s":"A"}]', '{"k":NaN}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert not any(r[0] for r in rows.select(is_json_object(F.col("t"))).collect())


def test_wrapped_frames_and_candles_must_be_objects(spark):
    frames = {'{"data":{"k":1}}': "wrapped", '{"data":"{\\"k\\":1}"}': "other", '{"data":[1]}': "other",
              '{"k":1}]': "not_json"}
    rows = spark.createDataFrame([(i, 1, t) for i, t in enumerate(frames)],
                                 "frame_id long, connection_id long, payload string")
    kinds = {r["frame_id"]: r["kind"] for r in quarantined_frames(rows).collect()}
    assert kinds == dict(enumerate(frames.values()))
    candles = [5, "x", [1], None, "{}"]
    _, rejected = split_quarantine(raw_fields(topic(spark, [{**kline(), "k": k} for k in candles] + [kline()])))
    assert [r["reason"] for r in rejected.orderBy("offset").collect()] == ["no_kline"] * len(candles)


def test_texts_sent_as_other_json_types_are_missing_in_silver(spark):
    sent = [{**kline(c=12.5, o=True, h={"a": 1}, l="1.4"), "s": 123}, kline(c="12.5", B='"c": 5', o=None), kline()]
    rows = typed_messages(topic(spark, sent)).orderBy("offset").collect()
    assert [r["symbol"] for r in rows] == ["unknown", "ABCUSDT", "ABCUSDT"]
    assert [r["close_price"] for r in rows] == [0.0, 12.5, 1.7]
    assert [(r["open_price"], r["high_price"], r["low_price"]) for r in rows][0] == (0.0, 0.0, 1.4)
    assert raw_fields(topic(spark, sent)).orderBy("offset").first()["close_price"] == "12.5"


def test_doubles_are_written_with_the_digits_they_need(spark):
    values = [2e23, 1e23, -2e23, 8.41e21, 1e-5, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, 0.0, -0.0, 12345.678]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in rows.select(double_to_text(F.col("v"))).collect()]
    assert [float(t) for t in texts] == values
    assert texts[:4] == ["2.0E23", "1.0E23", "-2.0E23", "8.41E21"] and texts[8:10] == ["0.0", "0.0"]
