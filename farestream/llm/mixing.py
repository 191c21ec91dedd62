"""Interleaving the sources of a corpus by target weights.

Every source's documents are put in a random but repeatable order and cut into
blocks of about equal text.  A source with weight w should have delivered w * t
blocks after t places.  Its i-th block is therefore released at place
floor((i - 1) / w) and due by place ceil(i / w) (Pfair windows), and of the
released blocks the one due first comes next.

Places are scheduled in rounds of at most ``resolution``.  How many blocks of a source a round
gets follows from its exact target at the end of the round, so what one round rounds
off the next makes up for, however many rounds there are.  At every place each source
is less than two blocks away from its target: one for the ends of the round and one
for the order inside.  Rounds with equal block counts have the same order.  When a
source runs out, the others keep their proportions; one with weight 0 comes after all
others.  No document is dropped or repeated.

Rows that share ``doc_id`` and ``source`` share a place.  Null is a source like
any other, as is a null ``doc_id`` a document; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farestream.llm.tables import stored

BLOCK_CHARS = 65_536
RESOLUTION = 1_000
# Each source is summed up in this many parts, so no task takes a whole source.
PARTS = 4_096
ORDER_TASKS = 32


def due_first(blocks: Column, places: Column) -> Column:
    """The order of one round of ``places`` blocks, the sum of ``blocks``: an array of (source,
    number) with ``blocks[s]`` entries for source ``s``.  Both count from 0."""

    def step(state: Column, place: Column) -> Column:
        # Windows of a source's next block: released at floor(done / w), due at ceil((done + 1) / w), w = m / places.
        def window(m: Column, s: Column) -> Column:
            done = state["done"][s]
            open_ = (done < m) & (F.floor(done * places / m) <= place)
            return F.when(open_, F.struct(F.ceil((done + 1) * places / m).alias("due"), s.alias("s")))

        chosen = F.array_min(F.transform(blocks, window))["s"]
        return F.struct(
            F.transform(state["done"], lambda d, s: d + F.when(s == chosen, 1).otherwise(0)).alias("done"),
            F.concat(state["order"], F.array(F.struct(chosen.alias("s"), state["done"][chosen].alias("k")))).alias("order"),
        )

    start = F.struct(
        F.transform(blocks, lambda m: F.lit(0)).alias("done"),
        F.lit([]).cast("array<struct<s:int,k:int>>").alias("order"),
    )
    return F.aggregate(F.sequence(F.lit(0).cast("long"), places - 1), start, step)["order"]


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), then)[0]


def round_ends(sources: Column, places: Column, resolution: int) -> Column:
    """How many blocks of each source are out before each round and after the last: an array of arrays.

    ``sources`` is an array of (``blocks``, ``weight``, ``gone``, ``rate``) in the order in which sources
    run out, with the blocks of all earlier ones and the weight of all that are left."""

    def step(state: Column, end: Column) -> Column:
        # The exact targets at a place: each source has delivered weight * time, or all it has.
        time = F.array_max(F.transform(sources, lambda x: (end - x["gone"]) / x["rate"]))
        exact = lambda t: F.transform(sources, lambda x: F.when(end == places, x["blocks"].cast("double")).otherwise(F.least(x["blocks"], x["weight"] * t)))

        def filled(targets: Column) -> Column:
            least = F.zip_with(state["done"], targets, lambda d, t: F.greatest(d, F.floor(t)))
            return _let(least, lambda sure: _let(spare(targets, sure), lambda more: chosen(sure, more)))

        # A source between two whole blocks may get the next one now; those due first do.
        def spare(targets: Column, sure: Column) -> Column:
            due = lambda x, s: F.when(sure[s] < F.ceil(targets[s]), F.struct(((sure[s] + 1) / x["weight"]).alias("due"), s.alias("s")))
            return F.transform(sources, due)

        def chosen(sure: Column, more: Column) -> Column:
            left = (end - F.aggregate(sure, F.lit(0).cast("long"), lambda a, b: a + b)).cast("int")
            first = F.slice(F.array_sort(F.filter(more, lambda x: x.isNotNull())), 1, F.greatest(left, F.lit(0)))
            return _let(F.element_at(F.concat(F.array(F.lit(None)), first), -1), lambda last: F.zip_with(sure, more, lambda n, x: n + F.when(x <= last, 1).otherwise(0)))

        return _let(_let(_let(time, exact), filled), lambda done: F.struct(done.alias("done"), F.concat(state["ends"], F.array(done)).alias("ends")))

    none = F.transform(sources, lambda x: F.lit(0).cast("long"))
    full = F.transform(F.sequence(F.lit(1).cast("long"), F.ceil(places / resolution)), lambda r: F.least(r * resolution, places))
    # Shares change where a source runs out, so a round ends there too.
    out = F.transform(sources, lambda x: x["gone"] + x["rate"] / x["weight"] * x["blocks"])
    ends = F.array_union(full, F.array_union(F.transform(out, lambda x: F.floor(x)), F.transform(out, lambda x: F.ceil(x))))
    ends = F.array_sort(F.filter(ends, lambda x: (x > 0) & (x <= places)))
    return F.aggregate(ends, F.struct(none.alias("done"), F.array(none).alias("ends")), step)["ends"]


def block_places(sources: DataFrame, resolution: int = RESOLUTION) -> DataFrame:
    """For ``sources`` (``source_key``, ``blocks``, ``weight``) the ``place`` of every ``block``.

    ``sources`` has a row for each source, and is gathered in one row."""
    by_end = Window.orderBy(F.col("blocks") / F.col("weight"), "source_key")
    gone = F.coalesce(F.sum("blocks").over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rate = F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing))
    listed = sources.select(F.row_number().over(by_end).alias("n"), F.col("source_key").alias("key"), "blocks", "weight", gone.alias("gone"), rate.alias("rate"))
    one = listed.agg(F.sort_array(F.collect_list(F.struct("n", "key", "blocks", "weight", "gone", "rate"))).alias("list"), F.sum("blocks").alias("places"))
    one = stored(one.where("places > 0").select("list.key", round_ends(F.col("list"), F.col("places"), resolution).alias("ends")), "rounds")
    rounds = one.select("key", "ends", F.explode(F.sequence(F.lit(0), F.size("ends") - 2)).alias("round"))
    rounds = rounds.select("key", F.col("ends")[F.col("round")].alias("done"), F.col("ends")[F.col("round") + 1].alias("next"))
    total = lambda x: F.aggregate(x, F.lit(0).cast("long"), lambda a, b: a + b)
    rounds = rounds.select("key", "done", total("done").alias("start"), F.zip_with("next", "done", lambda b, a: b - a).alias("counts"))
    # A round's order is worked out place by place, so different rounds go to different tasks.
    orders = rounds.select("counts").distinct().repartition(ORDER_TASKS).select("counts", total("counts").alias("places"))
    orders = orders.select("counts", due_first(F.col("counts"), F.col("places")).alias("order"))
    # The outer form, as the plain one adds a filter on the order that is worked out before the rounds are spread.
    placed = rounds.join(orders, "counts").select("key", "done", "start", F.posexplode_outer("order").alias("at", "next"))
    s = F.col("next.s")
    return placed.select(F.col("key")[s].alias("source_key"), (F.col("done")[s] + F.col("next.k")).alias("block"), (F.col("start") + F.col("at")).alias("place"))


def mix(documents: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS, resolution: int = RESOLUTION) -> DataFrame:
    """``doc_id``, ``source``, ``n_chars``, ``block`` and ``place`` of every document.

    Without ``weights`` a source counts by the square root of its size, which lifts
    small sources.  A source not named in ``weights`` gets the smallest weight there."""
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    docs = documents.select("doc_id", "source", size.alias("n_chars")).groupBy("doc_id", "source").agg(F.sum("n_chars").alias("n_chars"))
    shuffled = F.xxhash64(F.lit("mix"), "doc_id")
    docs = docs.select(
        "*", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), shuffled.alias("h"),
        F.pmod(F.shiftrightunsigned(shuffled, 40), F.lit(PARTS)).alias("part"), (F.col("n_chars") + 1).alias("size"),
    )
    docs = stored(docs, "sizes")
    parts = docs.groupBy("source_key", "part").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0))), "parts")

    weight = F.sqrt(F.sum("total"))
    if weights:
        weight = F.lit(float(min(weights.values())))
        for name, w in weights.items():
            weight = F.when(F.col("source_key") == "=" + name, float(w)).otherwise(weight)
    sources = parts.groupBy("source_key").agg(F.ceil(F.sum("total") / block_chars).alias("blocks"), F.greatest(weight, F.lit(1e-100)).alias("weight"))

    own = Window.partitionBy("source_key", "part").orderBy("h", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    within = docs.withColumn("within", F.coalesce(F.sum("size").over(own), F.lit(0))).join(parts.drop("total"), ["source_key", "part"])
    within = within.withColumn("block", F.floor((F.col("before") + F.col("within")) / block_chars))
    places = stored(block_places(sources, resolution), "places")
    return within.join(places, ["source_key", "block"]).select("doc_id", "source", "n_chars", "block", "place")


def mixed(documents: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``documents`` with their own columns, sorted into the interleaved order."""
    places = mix(documents, weights, block_chars).select(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), "place")
    same = documents["doc_id"].eqNullSafe(places["_doc"]) & documents["source"].eqNullSafe(places["_source"])
    joined = documents.join(places, same).orderBy(places["place"], F.xxhash64(F.lit("mix"), documents["doc_id"]))
    return joined.select(*[documents[c] for c in documents.columns])
