"""Decoding topic payloads, and the encode/decode round trip.

Payloads here are made up for the test, including deliberately broken ones."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from farestream.operators import messages
from farestream.operators.fill import zero_fill
from farestream.plans import lake, pipeline
from farestream.plans.tables import table
from farestream.schema import TRIP

GOOD = b'{"key": "k1", "fare_amount": 5, "pickup_datetime": "2014-01-01 00:00:00 UTC", "pickup_longitude": -73.9, "pickup_latitude": 40.7, "dropoff_longitude": -73.9, "dropoff_latitude": 40.7, "passenger_count": 1}'

CASES = [
    (GOOD, True, None),
    (GOOD.replace(b'"passenger_count": 1}', b'"passenger_count": 1.0, "extra": 3}'), True, None),
    (GOOD.replace(b'"passenger_count": 1}', b'"passenger_count": 1.5}'), True, "bad_count"),
    (GOOD.replace(b'"2014-01-01 00:00:00 UTC"', b"0"), True, "bad_time"),
    (GOOD.replace(b'"pickup_longitude": -73.9, "pickup_latitude": 40.7, ', b""), True, None),
    (GOOD.replace(b'"fare_amount": 5', b'"fare_amount": "abc"'), True, None),
    (GOOD[:60], False, "undecodable"),
    (b"", False, "undecodable"),
    (None, False, "undecodable"),
    (b"[1, 2]", False, "undecodable"),
    (b"null", False, "undecodable"),
    (GOOD.replace(b'"', b"'"), False, "undecodable"),
    (GOOD + b" xyz", False, "undecodable"),
    (GOOD + GOOD, False, "undecodable"),
    (GOOD.replace(b'"fare_amount": 5', b'"fare_amount": NaN'), False, "undecodable"),
    (GOOD.replace(b"k1", b"k\xff\xfe"), False, "undecodable"),
]


def test_decode_and_reasons(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "offset bigint, value binary")
    df = df.withColumn("partition", F.lit(0)).withColumn("timestamp", F.current_timestamp())
    classified = {r.offset: r for r in messages.classify(df, keep=["offset"]).collect()}
    for i, (_, decoded, reason) in enumerate(CASES):
        assert classified[i].decoded is decoded, i
        assert classified[i].reason == reason, i
    assert classified[3].pickup_datetime == "0"
    assert classified[1].passenger_count == 1.0
    assert classified[4].pickup_longitude is None and classified[4].key == "k1"
    assert classified[5].fare_amount is None and classified[5].key == "k1"
    assert all(getattr(classified[6], c) is None for c in TRIP.fieldNames())


def test_json_encode_round_trip(spark, odd):
    rows = lake.lake_rows(spark, odd)
    encoded = lake.json_encode(spark, odd)
    decoded = encoded.select(F.from_json("json", rows.schema, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"}).alias("r")).select("r.*")
    assert decoded.exceptAll(rows).count() == 0 and rows.exceptAll(decoded).count() == 0
    sample = json.loads(encoded.first().json)
    assert set(sample) == set(rows.columns)


def test_publish_round_trip(spark, odd):
    trips = table(spark, odd, "taxi_fares")
    values = pipeline.publish_fares(spark, odd)
    decoded = values.select(F.from_json("value", TRIP).alias("r")).select("r.*")
    filled = zero_fill(trips)
    assert values.count() == trips.count()
    assert decoded.exceptAll(filled).count() == 0 and filled.exceptAll(decoded).count() == 0


def test_numbers_and_texts_keep_their_meaning(spark):
    from farestream.functions import payload

    values = [GOOD.replace(b'"fare_amount": 5', b'"fare_amount": "NaN"'), GOOD.replace(b'"k1"', b"1.50"), b"  " + GOOD + b"\n"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset int, value binary")
    rows = {r.offset: r for r in payload.decode_messages(df, keep=["offset"]).collect()}
    assert all(r.decoded for r in rows.values())
    assert rows[0].fare_amount is None and rows[1].key == "1.50" and rows[2].key == "k1"


def test_text_fields_come_from_the_top_level(spark):
    from farestream.functions import payload

    texts = {
        '{"meta":{"key":1.5},"key":"2.50"}': "2.50",
        '{"meta":{"key":1.5},"key":2.50}': "2.50",
        '{"note":"\\"key\\": 7.5","key": -1.500E+2, "more": [3.0]}': "-1.500E+2",
        '{"key": 1.50, "key": 2.5}': "2.5",
        '{"note": "}", "key": "k"} {}': None,
        '{"key": "a}b"}': "a}b",
    }
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "offset int, value binary")
    found = {r.offset: r.key for r in payload.decode_messages(df, keep=["offset"]).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_working_set_keeps_line_breaks(spark, tmp_path):
    rows = [("a\nb", 1.0, 'say "hi",\r\nthen go', None, 1.0, 2.0, 3.0, 1.0), ("c", None, "", 1.0, 1.0, 2.0, 3.0, 1.0)]
    spark.createDataFrame(rows, TRIP).write.parquet(f"{tmp_path}/taxi_fares.parquet")
    assert sorted(tuple(r) for r in pipeline.working_set_extract(spark, str(tmp_path)).collect()) == rows
