"""Mixing sources to target weights by systematic sampling of whole documents.

Every source gets a share of all words by its weight, at most MOST_REPEATS times
its own words; what a source can't take goes to the others by weight. Within a
source each document is expected ``target / source words`` times. Documents
stand in a fixed order, their expected copies are summed up in that order from
one random offset, and a document is taken once for each whole number that its
own step crosses. So each document is taken the expected number of times rounded
down or up, and the total of a source is off by less than one copy.

The order goes by size class, so the words taken come near the target too, and a
source of any size is summed in many blocks: block totals first, then positions
inside each block. Only built-in column functions are used.

Null text has no words. Documents without a source form one source, the last in
order. A source without words has target 0 and is not taken. Rows that are equal
in every column count as separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_REPEATS = 3
#: Weights by the order of source names, repeating.
WEIGHTS = (1.0, 2.0, 3.0)
#: Blocks that each size class of a source is dealt to.
SLOTS = 64

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of non-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Targets of (_source, _unnamed, source_size) rows, one for each source.

    With r = most * size / weight, the sources with the smallest r stop at
    ``most`` times their size and all others get the same words per weight. The
    sources are walked once in the order of r; their number, not that of the
    documents, bounds this step.
    """
    by_name = Window.orderBy("_unnamed", "_source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    before = Window.orderBy("_full_at", "_unnamed", "_source").rowsBetween(Window.unboundedPreceding, -1)
    open_words = F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    return (sizes.withColumn("_weight", weight)
            .withColumn("_full_at", most * F.col("source_size") / F.col("_weight"))
            .withColumn("_level", open_words / open_weight)
            .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)["_level"])
            .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.col("_level") * F.col("_weight")))
            .select("_source", "_unnamed", "source_size", "target"))


def mix_sources(df: DataFrame, source: str = "source", text: str = "text", seed: int = 17,
                weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` (of its source), ``copies`` and ``taken`` (words).

    Existing columns of these names are replaced. Runs agree for the same rows and seed.
    """
    added = ("size", "source_size", "target", "copies", "taken")
    # The caller's columns get numbers as names meanwhile, so they can't clash with those used here.
    kept = {c: f"_kept_{i}" for i, c in enumerate(df.columns) if c.lower() not in added}
    rows = (df.select(*[F.col(c).alias(k) for c, k in kept.items()],
                      F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"), F.col(source).isNull().alias("_unnamed"),
                      F.xxhash64(*[F.col(c) for c in kept]).alias("_hash"), word_count(F.col(text)).alias("size"))
            .withColumn("_class", F.floor(4 * F.log2(F.col("size") + 1)))
            .withColumn("_slot", F.pmod(F.col("_hash"), F.lit(SLOTS))))
    block = ["_source", "_unnamed", "_class", "_slot"]
    blocks = rows.groupBy(*block).agg(F.count("*").alias("_rows"), F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_source", "_unnamed").orderBy("_class", "_slot").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(blocks.groupBy("_source", "_unnamed").agg(F.sum("_words").alias("source_size")), weights, most)
    placed = (blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
              .drop("_rows", "_words").join(targets, ["_source", "_unnamed"]))

    inside = Window.partitionBy(*block).orderBy("size", "_hash")
    place = F.col("_before") + F.row_number().over(inside)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source", "_unnamed"), F.lit(1 << 30)) / float(1 << 30)
    crossed = F.floor(F.col("_place") * F.col("_expected") + offset) - F.floor((F.col("_place") - 1) * F.col("_expected") + offset)
    return (rows.join(placed, block)
            .withColumn("_place", place).withColumn("_expected", expected)
            .withColumn("copies", crossed).withColumn("taken", F.col("copies") * F.col("size"))
            .select(*[F.col(k).alias(c) for c, k in kept.items()], *added))


def take_mixed(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each repeated as often as it is taken, without the columns of the mix."""
    return (mixed.where("copies > 0").select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy of the mix"))
            .drop("size", "source_size", "target", "copies", "taken", "copy of the mix"))
