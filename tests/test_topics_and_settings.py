"""File topics, Kafka option formatting and filter settings validation."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from farestream.operators.filters import IngestFilter
from farestream.sources import topic
from farestream.sources.topic import FileTopic


def test_publishing_twice_continues_offsets(spark):
    sink = FileTopic(path=f"{tempfile.mkdtemp(prefix='farestream-test-')}/topic", partitions=3)
    # made-up payloads
    values = spark.createDataFrame([(f'{{"key": "k{i}"}}',) for i in range(50)], "value string").repartition(4)
    topic.publish(values, sink)
    first_top = topic.read_batch(spark, sink).agg(F.max("offset")).first()[0]
    topic.publish(values, sink)
    records = topic.read_batch(spark, sink)
    assert records.count() == 100
    assert records.groupBy("partition", "offset").count().where(F.col("count") > 1).count() == 0
    second = records.where(F.col("offset") > first_top).count()
    assert second == 50
    assert records.where(F.col("key").isNotNull()).count() == 0
    assert {r.partition for r in records.select("partition").distinct().collect()} <= {0, 1, 2}


def test_kafka_starting_offsets_json():
    assert topic._kafka_offsets("trips", None) == "earliest"
    assert json.loads(topic._kafka_offsets("trips", {0: 5, 3: 17})) == {"trips": {"0": 5, "3": 17}}


@pytest.mark.parametrize("bad", ["2014/06/01", " 2014-06-01", "2014-02-30"])
def test_filter_refuses_malformed_dates(bad):
    with pytest.raises(ValueError):
        IngestFilter(start_date=bad, end_date="2015-01-01")


def test_filter_refuses_unknown_combination():
    with pytest.raises(ValueError):
        IngestFilter(combine="any")
