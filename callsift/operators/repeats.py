"""Treat the few rows whose keys repeat or meet another table, and leave all other rows where they are.

Most calls arrive once. A join or grouping by key would still shuffle and sort each
whole record. Here only keys are counted; bitmaps of the hashes of those that matter
are broadcast, and rows that match no bit skip the shuffle. Rows that share a hash by
chance are treated like the others, so results are exact however many keys there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for the hashes of keys: bitmaps of at most 16 MB, of which ten million keys set 7 %.
HASHES = 1 << 27
_POSSIBLE = "_possible"


def split_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that may have one of ``keys`` (all that do and few others), and rows that have none."""
    place = F.pmod(F.xxhash64(*on), F.lit(HASHES))
    bit = F.bitmap_bit_position(place)
    # A hash is never null. Said here, it saves a filter under ``keys``, so Spark computes them once if the caller joins them too.
    bitmap_no = F.coalesce(F.bitmap_bucket_number(place), F.lit(0))
    bitmaps = keys.groupBy(bitmap_no.alias("_bitmap_no")).agg(F.bitmap_construct_agg(bit).alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = rows.withColumn("_bitmap_no", bitmap_no).join(F.broadcast(bitmaps), "_bitmap_no", "left")
    marked = joined.withColumn(_POSSIBLE, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
    return marked.where(_POSSIBLE).select(*rows.columns), marked.where(~F.col(_POSSIBLE)).select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows that have none of ``keys``; rows with a null key stay."""
    possible, others = split_by_keys(rows, keys, on)
    return others.unionByName(possible.join(keys.select(*on), [*on], "left_anti").select(*rows.columns))


def with_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows that have one of ``keys``."""
    return split_by_keys(rows, keys, on)[0].join(keys.select(*on), [*on], "left_semi").select(*rows.columns)


def resolve_repeats(rows: DataFrame, on: Sequence[str], resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``resolve``, which treats each key's rows on their own and leaves a single one as it is, applied only to rows whose key may repeat."""
    repeated = rows.groupBy(*on).agg(F.count("*").alias("_n")).where("_n > 1")
    several, single = split_by_keys(rows, repeated, on)
    resolved = resolve(several)
    return single.select(*resolved.columns).unionByName(resolved)
