"""Classifying topic messages the way the ingest job does.

Every message is decoded, its pickup time parsed, and then it is either
rejected with a reason, filtered out by the ingest filter, or accepted.
The same expressions serve the streaming ingest and the batch reports, so
both always agree.

Reject reasons, first that applies:

- ``undecodable``: the value is empty, not valid UTF-8 or not one JSON object;
- ``bad_time``: the pickup time is missing, null or does not parse (a
  published ``0`` is bad);
- ``bad_count``: the passenger count is a number with a nonzero fraction.

Messages of another shape are read by their own :class:`farestream.schema.Record`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farestream.functions import free_times, payload, times
from farestream.operators.columns import replace_column
from farestream.operators.filters import IngestFilter
from farestream.schema import TRIP_RECORD, Record

REASONS = ["undecodable", "bad_time", "bad_count"]


def classify(messages: DataFrame, keep: list[str] | None = None, record: Record = TRIP_RECORD) -> DataFrame:
    """Decoded messages with ``wall_clock``, ``instant`` (both UTC-free
    ``TIMESTAMP_NTZ``) and ``reason`` (null for messages that are not
    rejected).  ``keep`` lists topic-record columns carried along."""
    decoded = payload.decode_messages(messages, keep, record.payload)
    text, clock = F.col(record.time), free_times if record.free_form_times else times
    timed = decoded.withColumns({"wall_clock": clock.wall_clock(text), "_offset": clock.offset_seconds(text)})
    instant = F.timestamp_add("SECOND", -F.col("_offset"), F.col("wall_clock"))
    reason = (
        F.when(~F.col("decoded"), F.lit("undecodable"))
        .when(F.col("wall_clock").isNull(), F.lit("bad_time"))
    )
    for count in map(F.col, record.whole_numbers):
        reason = reason.when(count.isNotNull() & (count != F.floor(count)), F.lit("bad_count"))
    return timed.withColumns({"instant": instant, "reason": reason}).drop("_offset")


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds.

    A plain ``where`` on parsed columns is pushed below the projection that
    parses the payload, and the parse then runs twice.  Here each row becomes
    an array of itself or nothing, which the optimizer keeps above the parse.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(F.coalesce(condition, F.lit(False)), F.array(row))))


def passes(settings: IngestFilter):
    """The filter test of ``settings`` over classified messages."""
    return settings.condition(F.col("wall_clock"), F.col("pickup_longitude"), F.col("pickup_latitude"))


def to_lake_rows(classified: DataFrame, extra: list[str] | None = None, record: Record = TRIP_RECORD) -> DataFrame:
    """Accepted rows in lake form: counts as integers, the day parts of the UTC
    instant, and the instant itself (millisecond precision) as the last column,
    under the name of the time text.  ``extra`` columns are put in front."""
    parts = times.date_parts(F.col("instant"))
    body = [parts.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in record.lake_schema() if f.name != record.time]
    shaped = classified.select(*(extra or []), *body, "instant", record.time)
    instant = times.to_millis(times.as_session_timestamp(F.col("instant")))
    return replace_column(shaped, record.time, instant).drop("instant")


def accepted(
    messages: DataFrame,
    settings: IngestFilter,
    extra: list[str] | None = None,
    *,
    fail_on_reject: bool = False,
    record: Record = TRIP_RECORD,
) -> DataFrame:
    """Lake rows of the messages that are not rejected and pass ``settings``.

    With ``fail_on_reject`` a message that would be rejected fails the job
    instead, with its position and reason in the error."""
    carry = extra or []
    if fail_on_reject:
        carry = list(dict.fromkeys([*carry, "partition", "offset"]))
    classified = classify(messages, keep=carry, record=record)
    condition = F.col("reason").isNull() & passes(settings)
    if fail_on_reject:
        where = F.concat_ws(
            " ", F.lit("message at partition"), F.col("partition").cast("string"), F.lit("offset"),
            F.col("offset").cast("string"), F.lit("rejected:"), F.col("reason"),
        )
        # Evaluated first, so a rejected message raises before the rest of
        # the condition can short-circuit it away.
        condition = F.assert_true(F.col("reason").isNull(), where).isNull() & condition
    kept = keep_rows(classified, condition)
    return to_lake_rows(kept, extra, record)


def rejected(messages: DataFrame) -> DataFrame:
    """One row per rejected message: ``partition``, ``offset``, ``reason``."""
    classified = classify(messages, keep=["partition", "offset"])
    return keep_rows(classified.select("partition", "offset", "reason"), F.col("reason").isNotNull())


def outcome(settings: IngestFilter) -> Column:
    """``rejected``, ``accepted`` or ``filtered_out`` for a classified message."""
    return (
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(passes(settings), F.lit("accepted"))
        .otherwise(F.lit("filtered_out"))
    )
