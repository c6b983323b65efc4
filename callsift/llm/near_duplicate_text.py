"""Near-duplicate documents by word shingles, with HyperMinHash sketches.

Two documents are linked when their sets of distinct shingles have a Jaccard
similarity of at least ``SIMILAR``; a group is all that links connect. Steps:

1. Each text becomes its shingle set, a fingerprint of that set and a sketch.
   For each of BUCKETS hash functions the sketch stores the smallest hash in 16
   bits, as its number of leading zeros and the ten mantissa bits after them.
   Every shingle goes to every bucket, so short texts have no empty buckets.
2. Equal sets form one class, so exact copies cost no comparisons.
3. Bands of the compressed registers put similar classes into common buckets: a
   pair at the threshold shares none of the 32 with a chance of 3 in a million.
   In each bucket all members are paired with one centre. Pairs whose
   collision-corrected Jaccard estimate is high enough are verified on full sets.
4. Where the rest of a bucket still holds several components, its members meet in
   blocks. Sketches tell which of them may be similar to one of another component.
   These meet again with their full sets, and a block keeps track of what it has
   joined: it only writes links that join two components. A pair with several
   common buckets is compared in the first one.

So no step writes the pairs of a group, and no link between groups is lost. All
intermediate tables are files in the shared folder.

Null texts and texts without words have no shingles and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.components import connected_components, stored
from callsift.llm.shingles import WordHashes, mix64, shared_count, shingle_set
from callsift.session import new_work_dir

#: Links need 100 * intersection >= SIMILAR * union.
SIMILAR = 80
BANDS, PER_BAND = 32, 5
BUCKETS = BANDS * PER_BAND
MANTISSA_BITS = 10
#: Standard deviations that an estimate may lie below the threshold, and still be verified.
MARGIN = 4.5
#: Classes of a bucket that are compared with as many others in one block.
BLOCK = 1024
#: Rows, with sketches or texts, of the blocks that share a task.
ROWS_WITH_SKETCH, ROWS_WITH_TEXT = 16_384, 2048
#: Documents that a worker signs at once.
ROWS_AT_ONCE = 500

_MULTIPLY = mix64(np.arange(1, BUCKETS + 1, dtype=np.uint64)) | np.uint64(1)
_ADD = mix64(np.arange(BUCKETS + 1, 2 * BUCKETS + 1, dtype=np.uint64))
_LEAST_ESTIMATE = SIMILAR / 100 - MARGIN * (SIMILAR / 100 * (1 - SIMILAR / 100) / BUCKETS) ** 0.5


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers (uint16) of a non-empty shingle set."""
    least = np.full(BUCKETS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at : at + 1024, None] * _MULTIPLY + _ADD).min(0), out=least)
    fraction, exponent = np.frexp((least >> np.uint64(11)).astype(float))  # 53 bits are exact in a float
    zeros = np.minimum(53 - exponent, 63)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).clip(0)
    return (zeros.astype(np.uint16) << MANTISSA_BITS) | mantissa.astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from equal registers, less the share that unequal minima have in common by chance.

    Two minima of sets of n and m elements fall into one register cell of
    relative width 2^-10 with a chance of 0.72 * 2^-10 * n * m / (n + m)^2.
    """
    equal = np.mean(a == b, axis=-1)
    chance = 0.7213 * 2.0**-MANTISSA_BITS * size_a * size_b / (size_a + size_b) ** 2.0
    return (equal - chance) / (1 - chance)


def promising(a, b, size_a, size_b) -> np.ndarray:
    """Whether pairs can be similar: their sizes allow it and their sketches don't speak against it."""
    sizes = 100 * np.minimum(size_a, size_b) >= SIMILAR * np.maximum(size_a, size_b)
    return sizes & (estimate(a, b, size_a, size_b) >= _LEAST_ESTIMATE)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """The exact test on two shingle sets."""
    if 100 * min(len(a), len(b)) < SIMILAR * max(len(a), len(b)):
        return False
    shared = shared_count(a, b)
    return 100 * shared >= SIMILAR * (len(a) + len(b) - shared)


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BUCKETS)


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def sign(docs: DataFrame, text: str, width: int) -> DataFrame:
    """Documents as structs ``doc``, with ``row``, ``n`` (set size), ``set`` (fingerprint; null if empty) and ``registers``."""
    source = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    at = docs.columns.index(text)
    schema = source.withColumns({"n": F.lit(0).cast("long"), "set": F.lit(None).cast("binary"), "registers": F.lit(None).cast("binary")}).schema

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(start, ROWS_AT_ONCE)
                sets = [shingle_set(t, width, hashes) for t in pc.struct_field(some.column(0), [at]).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    *some.columns, pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())], names=schema.fieldNames())

    return source.mapInArrow(signed, schema)


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The promising ones of pairs (low, high) of classes."""
    low = classes.select(F.col("node").alias("low"), F.col("n").alias("n_low"), F.col("registers").alias("r_low"))
    high = classes.select(F.col("node").alias("high"), F.col("n").alias("n_high"), F.col("registers").alias("r_high"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                good = promising(_registers(b["r_low"]), _registers(b["r_high"]), _numbers(b["n_low"]), _numbers(b["n_high"]))
                yield b.select(["low", "high"]).filter(pa.array(good))

    return pairs.join(low, "low").join(high, "high").select("low", "high", "n_low", "n_high", "r_low", "r_high").mapInArrow(choose, "low long, high long")


def _verified(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The pairs (low, high) whose full shingle sets are similar."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, own = WordHashes(), None, None
        for b in batches:
            good = []
            for low, a, c in zip(b["low"].to_pylist(), b["t_low"], b["t_high"]):
                if low != last:
                    last, own = low, shingle_set(a.as_py(), width, hashes)
                good.append(similar(own, shingle_set(c.as_py(), width, hashes)))
            yield b.select(["low", "high"]).filter(pa.array(good, pa.bool_()))

    return (pairs.join(texts.select(F.col("node").alias("high"), F.col("text").alias("t_high")), "high")
            .join(texts.select(F.col("node").alias("low"), F.col("text").alias("t_low")), "low")
            .select("low", "high", "t_low", "t_high").mapInArrow(verify, "low long, high long"))


def _mixed(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Members (key, band, node, component) of buckets with several components; centres, which have met all others, are left out."""
    own = members.where("node <> centre").join(parts, "node", "left").select("key", "band", "node", F.coalesce("component", "node").alias("component"))
    keys = own.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("key")
    return own.join(keys, "key")


def _in_blocks(rows: DataFrame, rows_per_task: int, *parts: DataFrame) -> DataFrame:
    """Rows, with what ``parts`` say of their nodes, dealt so that any two of a bucket meet in one block (key, i, j).

    ``task`` is the task of the block. A row of block i stands on the left of
    (i, j) and, if i < j, not on its right.
    """
    sizes = rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("rows"))
    repeated = sizes.agg(F.coalesce(F.sum(F.col("rows") * F.col("blocks")), F.lit(0))).first()[0]
    rows = rows.join(sizes.drop("rows"), "key")
    for part in parts:
        rows = rows.join(part, "node")
    dealt = (rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("blocks", "other"))
    return dealt.withColumn("task", F.pmod(F.xxhash64("key", "i", "j"), F.lit(int(repeated) // rows_per_task + 1)))


def _blocks(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows on the left and on the right of each block; the same ones where a block meets itself."""
    column = {c: _numbers(table[c]) for c in ("key", "i", "j", "block")}
    order = np.lexsort((column["j"], column["i"], column["key"]))
    changed = np.any([np.diff(column[c][order]) != 0 for c in ("key", "i", "j")], axis=0)
    for rows in np.split(order, np.flatnonzero(changed) + 1):
        yield rows[column["block"][rows] == column["i"][rows]], rows[column["block"][rows] == column["j"][rows]]


def _candidates(x: int, others: np.ndarray, registers: np.ndarray, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """Those of ``others`` that can be similar to row x and share no earlier bucket with it."""
    equal = registers[others] == registers[x]
    good = promising(registers[others], registers[x], sizes[others], sizes[x])
    good[good] = ~equal[good].reshape(-1, BANDS, PER_BAND).all(2)[:, : bands[x]].any(1)
    return others[good]


def _may_link(mixed: DataFrame, classes: DataFrame) -> DataFrame:
    """(node): the classes whose sketch is close to one of another component in a common bucket."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        registers, sizes, bands, components = _registers(table["registers"]), *(_numbers(table[c]) for c in ("n", "band", "component"))
        found = np.zeros(table.num_rows, bool)
        for left, right in _blocks(table):
            for x in left:
                close = _candidates(x, right[components[right] != components[x]], registers, sizes, bands)
                found[close] = True
                found[x] |= len(close) > 0
        return pa.table({"node": np.unique(_numbers(table["node"])[found])})

    rows = _in_blocks(mixed, ROWS_WITH_SKETCH, classes)
    return rows.groupBy("task").applyInArrow(compare, "node long").distinct()


def _joining_links(mixed: DataFrame, classes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """(low, high): similar classes of different components, in each block no more than join its components."""
    def join(table: pa.Table) -> pa.Table:
        table, hashes = table.combine_chunks(), WordHashes()
        registers, sizes, bands, nodes = _registers(table["registers"]), *(_numbers(table[c]) for c in ("n", "band", "node"))
        sets: dict[int, np.ndarray] = {}
        for row, node in enumerate(nodes.tolist()):
            if node not in sets:
                sets[node] = shingle_set(table["text"][row].as_py(), width, hashes)
        joined = _numbers(table["component"]).copy()
        found = []
        for left, right in _blocks(table):
            for x in left:
                for y in _candidates(x, right[joined[right] != joined[x]], registers, sizes, bands):
                    if joined[x] != joined[y] and similar(sets[nodes[x]], sets[nodes[y]]):
                        found.append((nodes[x], nodes[y]))
                        joined[joined == joined[y]] = joined[x]
        return pa.table({"low": pa.array([f[0] for f in found], pa.int64()), "high": pa.array([f[1] for f in found], pa.int64())})

    rows = _in_blocks(mixed, ROWS_WITH_TEXT, classes, texts)
    return rows.groupBy("task").applyInArrow(join, "low long, high long")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5) -> DataFrame:
    """Documents with ``n_shingles``, ``component_id`` (the group's smallest key) and ``kept`` (one row of each group).

    ``width`` is the number of words in a shingle. Existing columns of these
    names are replaced. Of equal keys the first row is kept; a null key comes last.
    """
    folder = new_work_dir(docs.sparkSession, "near-duplicates")
    docs = docs.drop("n_shingles", "component_id", "kept")
    signed = stored(sign(docs, text, width), folder, "signed")
    own_key = F.col("doc").getField(key)
    first = F.min(F.struct(own_key.isNull().alias("unnamed"), own_key.alias("key"), F.col("row").alias("row"))).alias("first")
    classes = stored(signed.where("n > 0").groupBy("set").agg(F.min("row").alias("node"), first, F.first("n").alias("n"), F.first("registers").alias("registers")), folder, "classes")
    narrow = classes.select("node", "n", "registers")

    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("registers", 2 * PER_BAND * b + 1, 2 * PER_BAND)) for b in range(BANDS)])
    buckets = classes.select("node", F.posexplode(bands).alias("band", "key"))
    shared = buckets.groupBy("key").agg(F.min("node").alias("centre"), F.count("*").alias("rows")).where("rows > 1").select("key", "centre")
    members = stored(buckets.join(shared, "key"), folder, "members")
    texts = stored(signed.select(F.col("row").alias("node"), F.col("doc").getField(text).alias("text")).join(members.select("node").distinct(), "node"), folder, "texts")

    pairs = members.where("node > centre").select(F.col("centre").alias("low"), F.col("node").alias("high")).distinct()
    links = stored(_verified(_estimated(pairs, narrow), texts, width), folder, "links")
    mixed = stored(_mixed(members, stored(connected_components(links), folder, "parts")), folder, "mixed")
    close = stored(mixed.join(_may_link(mixed, narrow), "node", "left_semi"), folder, "close")
    more = stored(_joining_links(close, narrow, texts, width), folder, "more-links")
    whole = connected_components(links.union(more))

    grouped = classes.join(whole, "node", "left").select("set", "first", F.coalesce("component", "node").alias("component"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    chosen = grouped.drop("first").join(firsts, "component").select("set", F.col("first.key").alias("component_id"), F.col("first.row").alias("kept_row"))
    result = ["doc.*", F.col("n").alias("n_shingles"), "component_id"]
    return (signed.where("n > 0").join(chosen, "set").select(*result, (F.col("row") == F.col("kept_row")).alias("kept"))
            .union(signed.where("n = 0").withColumn("component_id", own_key).select(*result, F.lit(True))))
