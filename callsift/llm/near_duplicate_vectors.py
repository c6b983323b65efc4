"""Near-duplicate embeddings by counting window collisions on one-dimensional projections.

Unit vectors are projected on PROJECTIONS random directions. Two vectors with the
cosine ``SIMILAR`` or more are at most ``d = sqrt(2 - 2 SIMILAR)`` apart, so each
projection puts them within 2.5 d of each other with a chance of 98.8 %: the
window around a vector in the sorted projection holds its near duplicates. Pairs
that collide in at least COLLISIONS of the windows are verified in double
precision. At the threshold fewer than one pair in a million misses that count.

Equal vectors of a label are compared once, whatever their number. The others are
compared within their label only. A label with many vectors is first cut into
cells by the signs of a few more projections, in several tables with directions of
their own: at the threshold fewer than one pair in a hundred thousand shares no cell, and
a pair counts in the first table that brings it together. The cuts grow with the
label, so a cell stays near one block and the work grows little faster than the input.
A cell of many similar vectors is compared in blocks. A block gives the number of
links of each vector and one link to each of its neighbours' groups, not the pairs.

Vectors that are null, zero, or hold null or non-finite components, and vectors
without a label, link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.components import connected_components, stored
from callsift.session import new_work_dir

SIMILAR = 0.98
PROJECTIONS, COLLISIONS = 24, 19
WINDOW = 2.5 * (2 - 2 * SIMILAR) ** 0.5
#: Vectors of one side of a block.
BLOCK = 2048
#: Labels are cut if that takes at least so many cuts; with fewer, the tables cost more than they save.
LEAST_CUTS = 4
#: Share of the pairs at the threshold that may have no cell in common.
MISSED = 1e-5


def directions(length: int) -> np.ndarray:
    """The same random directions for vectors of a length in every task."""
    return np.random.default_rng(length).normal(size=(length, PROJECTIONS))


def cells(unit: np.ndarray, cuts: int) -> np.ndarray:
    """The cell of each unit vector in every table, the tables being enough for the number of cuts."""
    if not cuts:
        return np.zeros((len(unit), 1), np.int64)
    together = (1 - math.acos(SIMILAR) / math.pi) ** cuts  # the chance that a pair at the threshold shares a cell
    tables = math.ceil(math.log(MISSED) / math.log1p(-together))
    planes = np.random.default_rng([unit.shape[1], cuts]).normal(size=(tables, unit.shape[1], cuts))
    return np.stack([((unit @ table > 0) << np.arange(cuts)).sum(1) for table in planes], 1)


def unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of length 1; scaled first, so that no square overflows."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def links_between(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes (i, j) of the rows of ``a`` and ``b`` (unit vectors) whose cosine is SIMILAR or more."""
    line = directions(a.shape[1])
    near, far = a @ line, b @ line
    counts = np.zeros((len(a), len(b)), np.uint8)
    for p in range(PROJECTIONS):
        order = np.argsort(far[:, p])
        sorted_far = far[order, p]
        begin, end = np.searchsorted(sorted_far, near[:, p] - WINDOW), np.searchsorted(sorted_far, near[:, p] + WINDOW, "right")
        for i, (from_, to) in enumerate(zip(begin, end)):
            counts[i, order[from_:to]] += 1
    i, j = np.nonzero(counts >= COLLISIONS)
    good = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 65536]], b[j[k : k + 65536]]) >= SIMILAR for k in range(0, len(i), 65536)] or [np.empty(0, bool)])
    return i[good], j[good]


def near_duplicate_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row for each vector: the key, ``n_links``, ``component_id`` (smallest key reachable) and ``kept``.

    Repeated keys count as separate vectors; each is ``kept`` if its key is its component's.
    """
    folder = new_work_dir(df.sparkSession, "near-duplicate-vectors")
    usable = (F.col("label").isNotNull() & F.col("v").isNotNull()
              & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    # Equal vectors of a label share a mark of 128 bits; the others' first half keeps them spread over all tasks.
    rows = stored(df.select(F.col(key).alias("key"), F.col(label).alias("label"), F.transform(vector, lambda x: x.cast("double")).alias("v"))
                  .withColumn("row", F.monotonically_increasing_id())
                  .withColumn("mark", F.when(usable, F.xxhash64("label", "v")).otherwise(F.col("row")))
                  .withColumn("mark2", F.when(usable, F.xxhash64(F.lit(1), "label", "v"))), folder, "rows")
    marks = ["mark", "mark2"]
    distinct = stored(rows.where("mark2 is not null").groupBy(*marks).agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v"))
        .withColumn("length", F.size("v")), folder, "distinct")
    cuts = F.floor(F.log2(F.count("*") / BLOCK)).cast("int")
    sets = distinct.groupBy("label", "length").agg(F.min("node").alias("set"), F.when(cuts >= LEAST_CUTS, cuts).otherwise(0).alias("cuts"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.stack([batch[c].to_numpy() for c in ("length", "cuts")], 1)
            for kind in np.unique(kinds, axis=0):
                some = batch.filter(pa.array((kinds == kind).all(1)))
                where = cells(unit_vectors(some["v"]), int(kind[1]))
                offsets = np.arange(len(where) + 1, dtype=np.int32) * where.shape[1]
                yield pa.RecordBatch.from_arrays([*(some[c] for c in kept), pa.ListArray.from_arrays(offsets, where.ravel())], names=[*kept, "cells"])

    kept = ["set", "cuts", "node", "copies", "v"]
    placed = stored(distinct.join(sets, ["label", "length"]).select(*kept, "length").mapInArrow(
        place, "set long, cuts int, node long, copies long, v array<double>, cells array<long>"), folder, "placed")
    cell = ["set", "part", "cell"]
    blocks = (placed.select("set", F.posexplode("cells").alias("part", "cell")).groupBy(*cell)
              .agg(F.count("*").alias("vectors")).where("vectors > 1").select(*cell, F.ceil(F.col("vectors") / BLOCK).alias("blocks")))
    dealt = (placed.select(*kept, F.posexplode("cells").alias("part", "cell")).join(blocks, cell)
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(*kept, "part", "cell", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def compare(table: pa.Table) -> pa.Table:
        ids, block, copies = (table[c].to_numpy() for c in ("node", "block", "copies"))
        values = unit_vectors(table["v"].combine_chunks())
        left, right = (np.flatnonzero(block == table[c][0].as_py()) for c in ("i", "j"))
        i, j = links_between(values[left], values[right])
        i, j = left[i], right[j]
        if part := table["part"][0].as_py():
            earlier, new = cells(values, table["cuts"][0].as_py()), np.ones(len(i), bool)
            for p in range(part):
                new &= earlier[i, p] != earlier[j, p]
            i, j = i[new], j[new]
        if table["i"][0] == table["j"][0]:  # both orders of each pair are there
            i, j = i[i != j], j[i != j]
        else:
            i, j = np.concatenate([i, j]), np.concatenate([j, i])
        links = np.bincount(i, copies[j], minlength=len(ids)).astype(np.int64)
        # Each vector is linked to its smallest neighbour; a spanning set of the rest follows by merging.
        leader = np.arange(len(ids))
        while True:
            lower = leader.copy()
            np.minimum.at(lower, i, leader[j])
            lower = lower[lower]
            if np.array_equal(lower, leader):
                break
            leader = lower
        some = np.flatnonzero(links)
        return pa.table({"node": ids[some], "links": links[some], "leader": ids[leader[some]]})

    found = stored(dealt.groupBy(*cell, "i", "j").applyInArrow(compare, "node long, links long, leader long"), folder, "found")
    parts = connected_components(found.select(F.col("leader").alias("low"), F.col("node").alias("high")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = distinct.select(*marks, "node", "copies").join(counts, "node", "left").join(parts, "node", "left").select(
        *marks, F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    whole = rows.select("row", "key", *marks).join(linked, marks, "left").withColumn("component", F.coalesce("component", "row"))
    first = whole.groupBy("component").agg(F.min("key").alias("component_id"))
    return whole.join(first, "component").select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                                                (F.col("key") == F.col("component_id")).alias("kept"))
