"""Repeatable fault injection for any table, to test quality rules at full size.

Every choice is a seeded draw from a row's identity (see
``callsift.functions.draws``): the same seed and input give the same dirty table
under any partitioning, and each step is a narrow projection or a union, so no
shuffle is needed. Rates are per row, so counts are close to, not exactly,
``rate * rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions import draws
from callsift.functions import timestamps as ts
from callsift.schema import MALFORMED_TIMESTAMPS, RAW_FIELDS


#: A histogram of draws has two to the power of this many counts.
HISTOGRAM_BITS = 12


def _identity(cols: Sequence[str]) -> Column:
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def seeded_sample(df: DataFrame, rate: float, seed: int, identity: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``rate``, drawn from (seed, identity)."""
    return df.filter(draws.picked(seed, "sample", _identity(identity), rate))


def exact_sample(df: DataFrame, n: int, seed: int, identity: Sequence[str]) -> DataFrame:
    """Exactly ``n`` rows drawn without replacement, or all rows if there are fewer.

    The rows with the smallest draws are taken. The draw up to which they go is
    found from histograms, each of the range in which the last one places it, so
    nothing is sorted but rows with equal draws at the very end. Those are taken in
    the order of their identity.
    """
    drawn = df.withColumn("_draw", draws.draw64(seed, "exact-sample", _identity(identity)))
    low, bits, missing = 0, draws.DRAW64_BITS, n  # the wanted draw lies from ``low`` on within 2**bits
    while missing > 0 and bits > 0:
        step = min(HISTOGRAM_BITS, bits)
        bits -= step
        inside = drawn.where((F.col("_draw") >= low) & (F.col("_draw") < low + 2 ** (bits + step)))
        slot = F.shiftright(F.col("_draw") - low, bits)
        counts = dict(inside.groupBy(slot).count().collect())  # 2**HISTOGRAM_BITS rows at most
        for at in range(2**step):
            if counts.get(at, 0) > missing:
                low += at << bits
                break
            missing -= counts.get(at, 0)
        else:
            return df  # there are no more rows than wanted
    taken = drawn.where(F.col("_draw") < low) if n > 0 else drawn.limit(0)
    if missing > 0:
        taken = taken.union(drawn.where(F.col("_draw") == low).orderBy(*identity).limit(missing))
    return taken.drop("_draw")


def inject_nulls(df: DataFrame, seed: int, identity: Sequence[str], rate: float = 0.15,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """In about ``rate`` of rows, null exactly one of ``columns`` (default: all but the identity)."""
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in identity]
    ident = _identity(identity)
    hit = draws.picked(seed, "nulls", ident, rate)
    slot = draws.choice_index(seed, "nulls", ident, len(columns))
    return df.withColumns({
        c: F.when(hit & (slot == i), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
        for i, c in enumerate(columns)
    })


def inject_malformed_times(df: DataFrame, seed: int, identity: Sequence[str], rate: float = 0.03,
                           columns: Sequence[str] = ("start_time", "end_time"),
                           bad_values: Sequence[str] = MALFORMED_TIMESTAMPS) -> DataFrame:
    """In about ``rate`` of rows, replace one of ``columns`` (even odds) with a malformed value (even odds)."""
    ident = _identity(identity)
    hit = draws.picked(seed, "malformed", ident, rate)
    which = draws.choice_index(seed, "malformed-field", ident, len(columns))
    value = F.element_at(F.array(*[F.lit(v) for v in bad_values]),
                         (draws.choice_index(seed, "malformed-value", ident, len(bad_values)) + 1).cast("int"))
    return df.withColumns({
        c: F.when(hit & (which == i), value).otherwise(F.col(c).cast("string"))
        for i, c in enumerate(columns)
    })


def inject_duplicates(df: DataFrame, seed: int, identity: Sequence[str], share: float = 0.05,
                      copy_col: str = "copy_no") -> DataFrame:
    """Append exact copies of picked rows so that copies are about ``share`` of the output.

    A row is copied with probability ``share / (1 - share)``; ``copy_col`` is 0
    for originals and 1 for copies.
    """
    rate = share / (1.0 - share)
    originals = df.withColumn(copy_col, F.lit(0))
    copies = df.filter(draws.picked(seed, "duplicates", _identity(identity), rate)).withColumn(copy_col, F.lit(1))
    return originals.unionByName(copies)


def permute_seq(seq: Column | str, seed: int) -> Column:
    """A seeded bijection of non-negative BIGINTs onto non-negative BIGINTs.

    Distinct inputs always give distinct outputs, with no shuffle: the seed is
    added modulo 2**63, then multiply-xorshift rounds mix the bits. Each round
    is invertible modulo 2**63 (odd multipliers, right xorshifts).
    """
    v = F.col(seq) if isinstance(seq, str) else seq
    v = _add_mod63(v, draws.draw64(seed, "permute", F.lit(0)))
    for shift, mult in ((30, 0x3F58476D1CE4E5B9), (27, 0x14D049BB133111EB), (31, 0x2545F4914F6CDD1D)):
        v = _mul_mod63(v.bitwiseXOR(F.shiftright(v, shift)), mult)
    return v.bitwiseXOR(F.shiftright(v, 29))


def _m63() -> Column:
    return F.lit(str(2**63)).cast("decimal(20,0)")


def _add_mod63(v: Column, k: Column) -> Column:
    return F.pmod(v.cast("decimal(20,0)") + k.cast("decimal(20,0)"), _m63()).cast("long")


def _mul_mod63(v: Column, mult: int) -> Column:
    return F.pmod(v.cast("decimal(19,0)") * F.lit(str(mult)).cast("decimal(19,0)"), _m63()).cast("long")


def seeded_order(df: DataFrame, seed: int, identity: Sequence[str], out: str = "new_seq") -> DataFrame:
    """A new, repeatable pseudo-random arrival order, distinct for distinct identities.

    For one non-negative integer identity this is ``permute_seq`` (no shuffle).
    Otherwise 56 hash bits are drawn and rows with equal draws, which are rare,
    are told apart by their rank in identity order: ``draw * 128 + rank - 1``.
    That needs one shuffle on the draw, whose groups hold one row in practice.
    """
    if len(identity) == 1 and dict(df.dtypes)[identity[0]] in ("bigint", "int"):
        return df.withColumn(out, permute_seq(identity[0], seed))
    from pyspark.sql import Window
    h = F.shiftright(draws.draw64(seed, "order", _identity(identity)), 4)
    w = Window.partitionBy("_draw").orderBy(*[F.col(c) for c in identity])
    return (df.withColumn("_draw", h)
            .withColumn(out, F.col("_draw") * 128 + F.row_number().over(w) - 1)
            .drop("_draw"))


def raw_calls_from_table(calls: DataFrame) -> DataFrame:
    """The ten raw columns of stored calls: times as naive UTC ISO text, amount and flag as JSON text."""
    return calls.select(
        "call_id", "agent_id", "customer_phone",
        ts.naive_utc_text("start_time").alias("start_time"),
        ts.naive_utc_text("end_time").alias("end_time"),
        "call_outcome", "language", "disposition_code",
        F.when(F.col("amount_promised").isNotNull(), F.to_json(F.col("amount_promised").cast("variant"))).alias("amount_promised"),
        F.when(F.col("retry_flag").isNotNull(), F.when(F.col("retry_flag"), F.lit("true")).otherwise(F.lit("false"))).alias("retry_flag"),
    )


def dirty_table(df: DataFrame, seed: int, identity: Sequence[str], time_columns: Sequence[str],
                null_columns: Sequence[str], malformed_rate: float = 0.03, null_rate: float = 0.15,
                duplicate_share: float = 0.05) -> DataFrame:
    """The dirty-table job: malformed times, then nulls, then exact copies, then a new ``_seq``.

    A null can overwrite a malformed value, as the steps run in that order.
    Copies share their original's draws, so they are exact copies; the copy
    number only enters the new arrival order.
    """
    out = inject_malformed_times(df, seed, identity, malformed_rate, columns=time_columns)
    out = inject_nulls(out, seed, identity, null_rate, columns=null_columns)
    out = inject_duplicates(out, seed, identity, duplicate_share, copy_col="_copy")
    out = seeded_order(out, seed, [*identity, "_copy"], out="_seq")
    return out.drop("_copy").select("_seq", *[c for c in df.columns])


def dirty_calls(calls: DataFrame, seed: int) -> DataFrame:
    """A dirty raw copy of a clean calls table, with call_id as the row identity."""
    raw = raw_calls_from_table(calls)
    return dirty_table(raw, seed, ["call_id"], time_columns=["start_time", "end_time"],
                       null_columns=[c for c in RAW_FIELDS if c != "call_id"])


def dirty_calls_report(dirty: DataFrame) -> DataFrame:
    """Rows, distinct call_ids and duplicate rows of a dirty table, as the generator reports them."""
    from callsift.operators.audit import key_profile
    return key_profile(dirty.select("call_id"))

