"""Block-wise ranking and counting against brute force, with tiny blocks so
that running totals cross many blocks.  Rows are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from farestream.operators import batches


def _offsets(spark, seed=3):
    rnd = random.Random(seed)
    rows = []
    for p in range(3):
        offsets = sorted(rnd.sample(range(0, 500), 120 + 30 * p))
        rows += [(p, o) for o in offsets]
    return spark.createDataFrame(rows, "partition int, offset bigint")


def test_rank_in_group_matches_row_number(spark):
    df = _offsets(spark)
    ranked = batches.rank_in_group(df, "partition", "offset", block=16)
    brute = df.withColumn("rank", F.row_number().over(Window.partitionBy("partition").orderBy("offset")).cast("bigint"))
    assert ranked.exceptAll(brute).count() == 0 and brute.exceptAll(ranked).count() == 0


def test_count_at_or_above_matches_brute_force(spark):
    values = _offsets(spark)
    thresholds = spark.createDataFrame(
        [("g1", 0, 0), ("g1", 1, 250), ("g2", 1, None), ("g2", 2, 499), ("g3", 2, 10_000), ("g3", 0, 17)],
        "group_id string, partition int, committed_offset bigint",
    )
    got = {
        (r.group_id, r.partition): r["count"]
        for r in batches.count_at_or_above(values, thresholds, ["group_id", "partition"], "partition", "offset", "committed_offset", block=16).collect()
    }
    rows = values.collect()
    for t in thresholds.collect():
        expect = sum(1 for v in rows if v.partition == t.partition and (t.committed_offset is None or v.offset >= t.committed_offset))
        assert got[(t.group_id, t.partition)] == expect
