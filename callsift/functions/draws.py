"""Seeded pseudo-random draws that depend only on a seed and a row's identity.

A draw is read from ``md5('<seed>:<step>:<identity>')``, so it is the same
whatever the partitioning, the row order or the number of executors, and the
same value can be computed in any SQL engine with md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**32)
DRAW64_BITS = 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hash_hex(seed: int, step: str, identity: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(step), identity.cast("string")))


def draw_bits(seed: int, step: str, identity: Column | str, start: int = 1) -> Column:
    """32 pseudo-random bits (0 .. 2**32-1) as BIGINT, from hex digits start..start+7 of the hash."""
    hexits = F.substring(_hash_hex(seed, step, _col(identity)), start, 8)
    return F.conv(hexits, 16, 10).cast("long")


def uniform(seed: int, step: str, identity: Column | str) -> Column:
    """A draw in [0, 1)."""
    return draw_bits(seed, step, identity) / _SCALE


def picked(seed: int, step: str, identity: Column | str, rate: float) -> Column:
    """True for about ``rate`` of identities, independently per identity."""
    return draw_bits(seed, step, identity) < F.lit(int(rate * _SCALE))


def choice_index(seed: int, step: str, identity: Column | str, n: int) -> Column:
    """An index in 0..n-1, from hash digits independent of ``picked``'s."""
    return F.pmod(draw_bits(seed, step, identity, start=9), F.lit(n))


def draw64(seed: int, step: str, identity: Column | str) -> Column:
    """A pseudo-random non-negative BIGINT from 60 bits of the hash."""
    hexits = F.substring(_hash_hex(seed, step, _col(identity)), 1, 15)
    return F.conv(hexits, 16, 10).cast("decimal(20,0)").cast("long")
