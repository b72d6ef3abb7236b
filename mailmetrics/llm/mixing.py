"""Mix sources to target weights: capped water-filling and seeded whole and partial repeats.

A source may be repeated a few times at most. Weights share the wanted total; a source
whose share exceeds its cap stops there, and the excess goes to the others by weight. The
level at which that balances follows from running sums over the sources in order of cap
per weight, without a loop.

A source's target over its size says how often its documents are taken: every document
the whole number of times, and a seeded part of them once more. For that part the
documents stand in a random order fixed by seed and id, and those up to the wanted
number of words are taken. The order is cut into many slots, so the running sums of a
source that holds most of the corpus are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 1 << 14
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks, tabs and line ends; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources the weights in turn, in code-point order with NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, total: Column | None = None, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    Targets are in proportion to the weights, at most ``max_epochs`` times the size, and
    add up to ``total`` (default: all sizes) or to all caps if those are less. Sources of
    weight 0 or less, or NULL, get 0.
    """
    usable = F.col("weight") > 0
    cap = F.when(usable, F.col("source_size") * F.lit(float(max_epochs))).otherwise(0.0)
    weight = F.when(usable, F.col("weight").cast("double")).otherwise(0.0)
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.when(usable, F.col("cap") / F.col("w")).asc_nulls_first(), F.col("source"))
    sources = sources.withColumns({"cap": cap, "w": weight})
    sources = sources.withColumns({
        "wanted": total if total is not None else F.sum("source_size").over(everything).cast("double"),
        "capped": F.coalesce(F.sum("cap").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "open_weight": F.sum("w").over(fullest.rowsBetween(0, Window.unboundedFollowing))})
    # Below its place in this order every source is at its cap; the level is what the rest share.
    level = F.when(F.col("open_weight") > 0, (F.col("wanted") - F.col("capped")) / F.col("open_weight"))
    sources = sources.withColumn("level", F.when(F.col("cap") > level * F.col("w"), level))
    first = F.first("level", ignorenulls=True).over(fullest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.when(usable, F.least("cap", F.coalesce(first * F.col("w"), F.col("cap")))).otherwise(0.0)
    return sources.withColumn("target", target).drop("cap", "w", "wanted", "capped", "open_weight", "level")


def mix_sources(documents: DataFrame, weights=cyclic_weights, max_epochs: int = MAX_EPOCHS, seed: int = 17,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Say how often each document goes into a mix of the sources' weights.

    ``weights`` adds ``weight`` to a table of ``source`` and ``source_size`` (words). The
    mix is as large as the corpus. Returns per row the id, ``size``, ``source_size``,
    ``target`` (words the source is to give), ``repeats`` and ``taken`` (size times
    repeats). A NULL source is a source of its own; NULL and empty texts have size 0.
    Reruns give the same mix; each source misses its target by at most half its longest
    document. Other columns are not read. An empty table gives no rows.
    """
    sized = documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                             word_count(F.col(text_column)).alias("size"))
    draw = F.xxhash64(F.lit(seed), "id")
    rows = sized.withColumns({"draw": draw, "slot": F.shiftrightunsigned(draw, 50)})
    slots = rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    sources = water_fill(weights(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))), max_epochs=max_epochs)
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("source", "slot", F.coalesce(F.sum("slot_size").over(before), F.lit(0)).alias("before"))
    shares = slots.join(sources, slots.source.eqNullSafe(sources.source)).select(
        slots.source.alias("s"), F.col("slot").alias("p"), "before", "source_size", "target")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate + 1e-9)
    part = F.greatest(F.col("target") - whole * F.col("source_size"), F.lit(0.0))
    within = Window.partitionBy("source", "slot").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    return (rows.join(shares, rows.source.eqNullSafe(F.col("s")) & (F.col("slot") == F.col("p")))
            .withColumn("repeats", (whole + (middle < part).cast("int")).cast("int"))
            .select(F.col("id").alias(id_column), "size", "source_size", "target", "repeats",
                    (F.col("size") * F.col("repeats")).alias("taken")))
