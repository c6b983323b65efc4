"""The best documents for each item by a term-frequency score, with equal bags of terms scored once.

All integers but the term weights. With N documents that have terms, L terms in
them, n terms in one, and df documents that hold a term:

    weight = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    m      = 75 + 25 n N div L                       (100 for a document of average length)
    score  = sum over the item's terms, repeats included, of weight * (10^9 tf div (1000 tf + 12 m))

Only an item's terms can score, so each document is reduced to its bag of these
terms and to m. Documents that are equal in both form a class: they are grouped by
a hash, then by the bag itself. A class is scored once and stands for its first
documents by key; no more of them than the wanted results can be in a result.
A common text therefore costs one score, and only its first keys are shuffled.

Items are taken in blocks of a bounded vocabulary, which is broadcast.
Documents without a key take no part. Repeated rows are documents of their own.
Null and empty documents, and items without terms, are in no result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.llm.components import stored
from callsift.llm.terms import item_blocks, numbered, term_numbers, terms
from callsift.session import new_work_dir

#: Item terms, repeats included, that are searched for in one scan.
ITEM_TERMS = 16_384
#: Cells of the table of classes by terms that a worker scores at once.
CELLS = 4_000_000


def _bags(docs: DataFrame, key: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """(key, n, bag): a document's number of terms and its bag of item terms, as int32 numbers, then counts."""
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([source.schema["key"], T.StructField("n", T.LongType()), T.StructField("bag", T.BinaryType())])
    shipped = docs.sparkSession.sparkContext.broadcast(numbers)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for content in batch["text"]:
                found = terms(content.as_py())
                ids = numbered(found, shipped.value)
                sizes.append(len(found))
                bags.append(np.concatenate(np.unique(ids[ids > 0], return_counts=True)).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], names=schema.fieldNames())

    return source.mapInArrow(reduce, schema)


def _split(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and count of every entry of some bags."""
    parts = [np.frombuffer(b, np.int32) for b in bags.to_pylist()]
    sizes = [len(p) // 2 for p in parts]
    none = [np.empty(0, np.int32)]
    return (np.repeat(np.arange(len(parts)), sizes), np.concatenate(none + [p[:n] for p, n in zip(parts, sizes)]),
            np.concatenate(none + [p[n:] for p, n in zip(parts, sizes)]))


def _holding(bags: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term number occurs; each task sends one row for each term at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            held += np.bincount(_split(batch["bag"])[1], minlength=n_terms + 1)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["term", "docs"])

    out = np.zeros(n_terms + 1, np.int64)
    for term, docs in bags.select("bag").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs")).toLocalIterator():
        out[term] = docs
    return out


class Scorer:
    """Scores batches of classes for a block of items and keeps the ``k`` best documents of each."""

    def __init__(self, block: list, numbers: dict[bytes, int], weights: np.ndarray, k: int):
        self.k = k
        self.weights = np.zeros((len(weights), len(block)), np.int64)
        for i, (_, own) in enumerate(block):
            np.add.at(self.weights[:, i], numbered(own, numbers), 1)
        self.weights *= weights[:, None]
        # A term's share is below 10^6. Sums below 2^53 are exact in doubles, which multiply faster.
        if int(self.weights.sum(0).max()) * 1_000_000 < 2**53:
            self.weights = self.weights.astype(np.float64)

    def best(self, batches: Iterator[pa.RecordBatch]) -> list[list[tuple]]:
        """For each item its best (-score, key), in order."""
        best: list[list[tuple]] = [[] for _ in range(self.weights.shape[1])]
        least = np.ones(len(best))  # only scores above 0 count
        rows_at_once = max(1, CELLS // len(self.weights))
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(at, rows_at_once)
                row, term, count = _split(part["bag"])
                count, m = count.astype(np.int64), part["m"].to_numpy()[row]
                table = np.zeros((part.num_rows, len(self.weights)), self.weights.dtype)
                table[row, term] = 1_000_000_000 * count // (1000 * count + 12 * m)
                scores = table @ self.weights
                if part.num_rows > self.k:
                    least = np.maximum(least, np.partition(scores, -self.k, axis=0)[-self.k])
                good = scores >= least
                for i in np.flatnonzero(good.any(0)):
                    classes = np.flatnonzero(good[:, i])
                    new = ((-int(scores[c, i]), key) for c in classes for key in part["keys"][int(c)].as_py())
                    best[i] = heapq.nsmallest(self.k, [*best[i], *new])
                    if len(best[i]) == self.k:
                        least[i] = max(least[i], -best[i][-1][0])
        return best


def _search(docs: DataFrame, block: list, k: int, key: str, text: str, item_type: T.DataType, folder: str) -> DataFrame:
    """(item, key, score) of candidates for a block of items, the best ones of each task."""
    numbers = term_numbers(block)
    bags = stored(_bags(docs, key, text, numbers), folder, "bags")
    n_docs, n_terms = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([0, *(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(held) + 1))) for held in _holding(bags, len(numbers))[1:])])
    scorer = docs.sparkSession.sparkContext.broadcast(Scorer(block, numbers, weights, k))

    m = F.lit(75) + F.expr(f"(25L * n * {n_docs}L) div {max(1, n_terms)}L")
    alike = ["hash", "m", "bag"]
    first = Window.partitionBy(*alike).orderBy("key")
    some = bags.where(F.length("bag") > 0).select("key", "bag", m.alias("m"), F.xxhash64("bag").alias("hash"))
    classes = some.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k).groupBy(*alike).agg(F.collect_list("key").alias("keys"))
    schema = T.StructType([T.StructField("item", item_type), bags.schema["key"], T.StructField("score", T.LongType())])
    keys = [name for name, _ in block]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(keys[i], doc, -score) for i, best in enumerate(scorer.value.best(batches)) for score, doc in best]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.fieldNames(), f)) for f in found], arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)
    return classes.select("bag", "m", "keys").mapInArrow(score, schema)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(<item_key>, rank, <key>, score) of each item's ``k`` best documents with a score above 0, ties to the smaller key."""
    folder = new_work_dir(docs.sparkSession, "ranked-search")
    item_type = items.schema[item_key].dataType
    found = docs.sparkSession.createDataFrame([], T.StructType(
        [T.StructField("item", item_type), T.StructField("key", docs.schema[key].dataType), T.StructField("score", T.LongType())]))
    for n, block in enumerate(item_blocks(items, item_key, item_text, ITEM_TERMS)):
        found = found.union(stored(_search(docs, block, k, key, text, item_type, f"{folder}/{n}"), f"{folder}/{n}", "found"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score"))
