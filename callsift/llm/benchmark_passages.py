"""Passages of benchmark items in training documents, and documents without them.

Every run of ``width`` terms of an item is a window; an item with fewer terms is
one window. The windows of all items, as term numbers under a 64-bit hash, are
broadcast. Each document is scanned whole: hashes of its own windows are looked up
in that set, and those found are compared term by term. A term inside any window
that occurs is part of a passage, however many items share it.

Items are taken in blocks of a bounded size. One block is the usual case; with
more, each scan adds to what the ones before found.

Null and empty documents have no terms. Items without terms have no windows, and
what an item without a key finds is a passage, but no item is listed for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.llm.components import stored
from callsift.llm.terms import TERM_BYTES, item_blocks, numbered, term_numbers, terms
from callsift.session import new_work_dir

#: Item terms whose windows are broadcast at once (about 100 bytes each).
ITEM_TERMS = 500_000
_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = np.uint64(20)
PASSAGES = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def window_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` term numbers."""
    out = np.zeros(len(ids) - width + 1, np.uint64)
    for i in range(width):
        out = (out ^ ids[i : len(out) + i].astype(np.uint64)) * _MULTIPLY
        out ^= out >> np.uint64(29)
    return out


class WindowSet:
    """The distinct windows of one length, in the order of their hashes, and the items that have them."""

    def __init__(self, windows: list[tuple[int, np.ndarray]], width: int):
        rows = np.concatenate([w for _, w in windows])
        owners = np.repeat([item for item, _ in windows], [len(w) for _, w in windows])
        self.width = width
        self.windows, which = np.unique(rows, axis=0, return_inverse=True)
        hashes = np.array([window_hashes(w, width)[0] for w in self.windows])
        order = np.argsort(hashes, kind="stable")
        place = np.argsort(order)[which.ravel()]
        self.windows, self.hashes = self.windows[order].astype(np.int32), hashes[order]
        by_window = np.lexsort((owners, place))
        self.owners = owners[by_window]
        self.first_owner = np.searchsorted(place[by_window], np.arange(len(order) + 1))
        self.slots = np.zeros(1 << int(_SLOT_BITS), bool)  # most windows of a document end here
        self.slots[hashes >> (np.uint64(64) - _SLOT_BITS)] = True

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a document's term numbers where windows start, and which windows."""
        none = np.empty(0, np.int64)
        if len(ids) < self.width:
            return none, none
        hashes = window_hashes(ids, self.width)
        at = np.flatnonzero(self.slots[hashes >> (np.uint64(64) - _SLOT_BITS)])
        starts, found = [none], [none]
        place = np.searchsorted(self.hashes, hashes[at])
        while len(at):  # windows with equal hashes lie side by side
            inside = place < len(self.hashes)
            at, place = at[inside], place[inside]
            equal = self.hashes[place] == hashes[at]
            at, place = at[equal], place[equal]
            same = (self.windows[place] == ids[at[:, None] + np.arange(self.width)]).all(1)
            starts.append(at[same])
            found.append(place[same])
            at, place = at[~same], place[~same] + 1
        return np.concatenate(starts), np.concatenate(found)


class Passages:
    """Finds the windows of a block of items in documents."""

    def __init__(self, block: list, width: int):
        self.numbers = term_numbers(block)
        self.keys = [key for key, _ in block]
        by_width: dict[int, list] = {}
        for item, (_, own) in enumerate(block):
            ids, size = numbered(own, self.numbers), min(width, len(own))
            by_width.setdefault(size, []).append((item, np.lib.stride_tricks.sliding_window_view(ids, size)))
        self.sets = [WindowSet(windows, size) for size, windows in by_width.items()]

    def scan(self, found: list[bytes]) -> tuple[np.ndarray, set]:
        """Whether each term is part of a passage, and the keys of the items whose windows occur."""
        ids = numbered(found, self.numbers)
        change, items = np.zeros(len(ids) + 1, np.int64), set()
        for windows in self.sets:
            starts, which = windows.occurrences(ids)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + windows.width, -1)
            for w in np.unique(which):
                items.update(windows.owners[windows.first_owner[w] : windows.first_owner[w + 1]].tolist())
        return np.cumsum(change[:-1]) > 0, {self.keys[i] for i in items} - {None}


def _runs(inside: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
                  width: int = 10) -> DataFrame:
    """Documents with ``n_words`` (terms), ``passages`` (start, end of each run of found terms) and ``item_ids``.

    Passages count terms from 0, the end exclusive; runs that touch are one.
    Existing columns of these names are replaced. Rows are neither dropped nor merged.
    """
    source = docs.drop("n_words", "passages", "item_ids")
    kept, at = len(source.columns), source.columns.index(text)
    rows = source.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(PASSAGES).alias("passages"),
                         F.array().cast(T.ArrayType(items.schema[item_key].dataType)).alias("item_ids"))
    schema, folder = rows.schema, new_work_dir(docs.sparkSession, "benchmark-passages")

    def scanned(rows: DataFrame, block: list) -> DataFrame:
        shipped = docs.sparkSession.sparkContext.broadcast(Passages(block, width))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = shipped.value
            for batch in batches:
                sizes, runs, keys = [], [], []
                for content, known, listed in zip(batch.column(at), batch.column(kept + 1), batch.column(kept + 2)):
                    found = terms(content.as_py())
                    inside, new = finder.scan(found)
                    for run in known.as_py():
                        inside[run["start"] : run["end"]] = True
                    sizes.append(len(found))
                    runs.append(_runs(inside))
                    keys.append(sorted(new | set(listed.as_py())))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:kept], pa.array(sizes, pa.int64()), pa.array(runs, batch.schema.types[kept + 1]),
                     pa.array(keys, batch.schema.types[kept + 2])], names=schema.fieldNames())

        return rows.mapInArrow(scan, schema)

    before = None
    for n, block in enumerate(item_blocks(items, item_key, item_text, ITEM_TERMS)):
        # A worker never holds two blocks: the next scan starts from a table.
        before, rows = rows, scanned(rows if before is None else stored(rows, folder, f"scan-{n}"), block)
    return rows if before is not None else scanned(rows, [])


def passage_terms(passages: Column | str = "passages") -> Column:
    """How many terms of a document are part of passages."""
    return F.aggregate(passages, F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])


def cut_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """Documents of ``find_passages`` with their passages cut out of the text, from a passage's first term to its last.

    Drop the rows with passages instead to remove whole documents.
    """
    schema = found.schema

    def cut(content: str, runs: list[dict]) -> str:
        data = content.encode("utf-8", "surrogatepass")
        marks = np.frombuffer(data.translate(TERM_BYTES), np.uint8) != 32
        edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8))).reshape(-1, 2)
        parts, at = [], 0
        for run in runs:
            parts.append(data[at : edges[run["start"], 0]])
            at = edges[run["end"] - 1, 1]
        return b"".join([*parts, data[at:]]).decode("utf-8", "surrogatepass")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut(t.as_py(), runs) if (runs := r.as_py()) else t.as_py() for t, r in zip(batch[text], batch["passages"])]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, text, pa.array(texts, batch.schema.field(text).type))

    return found.mapInArrow(clean, schema)
