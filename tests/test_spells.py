"""Busy spells that late messages extend and join.  Messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from farestream.schema import TOPIC_RECORD
from farestream.sources.topic import FileTopic
from farestream.streaming import spells

START = dt.datetime(2014, 3, 4, 10)


def deliver(spark, source: FileTopic, first: int, trips: list[tuple[str, int, float]]) -> None:
    rows = []
    for i, (key, minutes, longitude) in enumerate(trips, start=first):
        at = f"{START + dt.timedelta(minutes=minutes):%Y-%m-%d %H:%M:%S} UTC"
        value = json.dumps({"key": key, "pickup_datetime": at, "pickup_longitude": longitude, "pickup_latitude": 40.755})
        rows.append((None, value.encode(), source.topic, 0, i, START + dt.timedelta(seconds=i), 0))
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(source.path)


def test_late_messages_join_spells_across_restarts(spark, tmp_path):
    source = FileTopic(path=f"{tmp_path}/topic")

    def found() -> list[tuple[int, int, int]]:
        rows = spells.run(spark, source, f"{tmp_path}/spells", f"{tmp_path}/checkpoint").orderBy("cell_x", "spell_start").collect()
        minutes = lambda t: int((t - START).total_seconds() // 60)
        return [(minutes(r.spell_start), minutes(r.spell_end), r.trips) for r in rows]

    deliver(spark, source, 0, [("a", 0, -73.955), ("b", 30, -73.955), ("c", 60, -73.955), ("x", 20, -73.945), ("d", 120, -73.955), ("e", 150, -73.955)])
    assert found() == [(0, 60, 3)]
    deliver(spark, source, 10, [("a", 0, -73.955), ("f", 180, -73.955), ("g", 400, -73.955)])  # the first is a copy
    assert found() == [(0, 60, 3), (120, 180, 3)]
    deliver(spark, source, 20, [("late", 90, -73.955)])
    assert found() == [(0, 180, 7)]
    assert found() == [(0, 180, 7)]
