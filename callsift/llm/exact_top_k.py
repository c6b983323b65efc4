"""Exact top-k inner products over an impact-ordered index, score at a time.

Vectors are turned into integers, floor(256 x) for each component. The index of
a block of vectors has one posting list for each dimension, cut into segments by
impact (component value). A query multiplies impacts by its own component, so it
opens a list's segments from the highest on where that is positive, and from the
lowest on where it is negative. At any time a vector's score is at most what its
opened segments allow plus, for each other dimension, what the next segment there
allows. All queries of a block open their next segments together, so these limits
are two matrix products. Opening stops only when the limits prove that few vectors
can reach the k-th best exact score found; those are rescored exactly.

Queries meet all vectors in blocks; each block gives its best k, and the best of
these are the result. Null vectors and those with null or non-finite components
take no part. Vectors of another length than the query's score over the common
components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
#: Vectors and queries of a block; a block's index takes about 1 KB for each vector.
VECTORS, QUERIES = 8192, 512
#: Segments of each dimension's posting list.
SEGMENTS = 64
#: Segments of each list that are open when the limits are compared.
OPENED = (32, 64)
#: Segments are opened while more than this share of the pairs in a block can still be in the result.
FEW = 0.02


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


class ImpactIndex:
    """Posting segments of a block: ``segment`` has each row's segment in each dimension, 0 being the highest."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        order = np.argsort(-vectors, axis=0, kind="stable")
        cuts = np.unique(np.linspace(0, len(vectors), SEGMENTS + 1).astype(int))
        self.segment = np.empty_like(order)
        np.put_along_axis(self.segment, order, np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))[:, None], 0)
        ranked = np.take_along_axis(vectors, order, 0).astype(float)
        self.highest, self.lowest = ranked[cuts[:-1]], ranked[cuts[1:] - 1]  # by segment and dimension

    def limits(self, queries: np.ndarray, opened: int) -> np.ndarray:
        """The most that each row can score with each query when so many segments of each list are open."""
        last = len(self.highest) - 1
        above = np.take_along_axis(self.highest, np.minimum(self.segment, opened), 0)
        below = np.take_along_axis(self.lowest, np.maximum(self.segment, last - opened), 0)
        return above @ np.maximum(queries, 0).T.astype(float) + below @ np.minimum(queries, 0).T.astype(float)

    def scores(self, rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a row and a query."""
        return np.einsum("...i,...i->...", self.vectors[rows], queries)

    def best(self, queries: np.ndarray, names: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, score and row of the k highest scores of each query among rows with another id, ties to the smaller id."""
        own = ids[:, None] == names
        least = np.full(len(queries), -np.inf)
        for opened in OPENED:
            most = self.limits(queries, opened)
            most += 1e-12 * np.abs(most)  # more than doubles lose by rounding beyond 2^53
            most[own] = -np.inf
            if len(ids) > k:  # k exact scores: the k-th best is no lower
                likely = np.argpartition(-most, k - 1, axis=0)[:k]
                found = np.where(np.take_along_axis(own, likely, 0), -np.inf, self.scores(likely, queries))
                least = np.maximum(least, found.min(0))
            possible = ~own & (most >= least)
            if possible.mean() <= FEW:
                break
        asked, rows = np.nonzero(possible.T)
        scores = np.concatenate([np.empty(0, np.int64), *(self.scores(rows[at : at + PAIRS], queries[asked[at : at + PAIRS]]) for at in range(0, len(rows), PAIRS))])
        order = np.lexsort((ids[rows], -scores, asked))
        asked, rows, scores = asked[order], rows[order], scores[order]
        first = np.arange(len(asked)) - np.searchsorted(asked, asked) < k
        return asked[first], scores[first], rows[first]


#: Pairs that are rescored at once.
PAIRS = 65_536


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, <key>, score) of each query's k best vectors other than its own.

    Both tables have the key and vector columns; rows without a key take no
    part, and rows that are equal in both count once.
    """
    def integers(df: DataFrame) -> DataFrame:
        scaled = F.transform(vector, lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
        usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(usable).select(F.col(key).alias("id"), scaled.alias("v")).distinct()

    base, asked = integers(vectors), integers(queries)
    n_base, n_asked = (max(1, -(-df.count() // size)) for df, size in ((base, VECTORS), (asked, QUERIES)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")
    sides = (base.select("id", "v", F.lit(False).alias("asks"), own(n_base).alias("i"), every(n_asked).alias("j"))
             .union(asked.select("id", "v", F.lit(True), every(n_base), own(n_asked))))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, asks, values = table["id"].to_numpy(), table["asks"].to_numpy(), _matrix(table["v"])
        if asks.all() or not asks.any():
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "score", "found")})
        asked, scores, rows = ImpactIndex(values[~asks]).best(values[asks], ids[asks], ids[~asks], k)
        return pa.table({"query_id": ids[asks][asked], "score": scores, "found": ids[~asks][rows]})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    hits = sides.groupBy("i", "j").applyInArrow(search, "query_id long, score long, found long")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(key), "score"))
