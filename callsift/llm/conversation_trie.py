"""A trie of conversations that start with the same turns, built by van Emde Boas recursion.

A node is a distinct sequence of first turns, and the root the empty one. Each
conversation is cut at half its depth. The turns before the cut get a name, so
that the parts below hang from equal names where the parts above are equal, and
both parts are treated the same way until one turn is left. Totals go the other
way: what lies below a cut is grafted onto the nodes above it.

A name is two exclusive ors of 64-bit hashes of turns with their depths. So the
names of a prefix's halves combine to the prefix's name, no level of the
recursion waits for another, and all levels run at once: a turn meets one row for
each level at which it lies beyond the cut, log2(depth) at most. Names and totals
are combined in each task before they are shuffled, so neither a conversation of
very many turns nor an opening that very many conversations share is gathered.

A node is identified by its smallest conversation and its depth. Each node's
total is summed over its members: a conversation gives the totals of those nodes
below that it is the smallest member of, so every node counts once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.llm.components import stored
from callsift.session import new_work_dir

#: Turn numbers that are ordered together in one task.
TURNS_AT_ONCE = 256
#: Range of conversation ids whose list is written as one text.
IDS_AT_ONCE = 4096
WORD = r"[^\x20\x09-\x0D]+"


class Trie(NamedTuple):
    """``nodes`` and ``ends``, the node (conv_id, depth) at which each conversation ends.

    Columns of ``nodes``: conv_id (the smallest member), depth, parent_conv_id
    (null for the root), n_convs, n_children, n_leaves and saved_tokens. The last
    turn of a node is turn number ``depth`` of conversation ``conv_id``. The parent
    is the node (parent_conv_id, depth - 1).
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``place``, the number of a turn in its conversation from 1 on; null roles and texts become empty.

    Turns are ordered by ``turn``, null first, equal ones by role and text. Rows
    that are equal in all columns are turns of their own. Rows without a
    conversation id are left out.
    """
    part = F.coalesce(F.floor(F.col("turn") / TURNS_AT_ONCE), F.lit(-(2**62)))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), part.alias("part"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.count("*").alias("rows")).select(
        "conv_id", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.join(parts, ["conv_id", "part"]).select(
        "conv_id", "turn", "role", "text", (F.col("before") + F.row_number().over(within)).alias("place"))


def _levels(length: Column, depth: Column, beyond: bool) -> Column:
    """Levels of the recursion at which a depth lies beyond the cut, or before a cut that has something beyond."""
    levels = F.sequence(F.lit(0), F.length(F.bin(length)) - 1)
    half = lambda k: F.call_function("shiftright", depth, k)
    if beyond:
        return F.filter(levels, lambda k: half(k) % 2 == 1)
    return F.filter(levels, lambda k: (half(k) % 2 == 0) & (F.call_function("shiftleft", half(k) + 1, k) < length))


def _cut(level: str) -> Column:
    """The number of the part that is cut in two at a level; a depth itself at level -1."""
    return F.when(F.col(level) < 0, F.col("depth")).otherwise(F.call_function("shiftright", F.col("depth"), F.col(level) + 1)).alias("cut")


def _named(rows: DataFrame) -> DataFrame:
    """Rows with the names (a, b) of their prefix and (up_a, up_b) of the prefix that is one turn shorter."""
    x, y = (F.xxhash64(F.lit(seed), "depth", "role_text_1", "role_text_2") for seed in (1, 2))
    rows = rows.select("conv_id", "length", "depth", "words", x.alias("x"), y.alias("y"))
    upper = rows.withColumn("level", F.explode(_levels(F.col("length"), F.col("depth"), beyond=False)))
    cuts = upper.groupBy("conv_id", "level", _cut("level")).agg(F.bit_xor("x").alias("above_x"), F.bit_xor("y").alias("above_y"))
    lower = rows.withColumn("level", F.explode(F.concat(F.array(F.lit(-1)), _levels(F.col("length"), F.col("depth"), beyond=True))))
    above = lower.withColumn("cut", _cut("level")).join(cuts, ["conv_id", "level", "cut"], "left")
    named = above.groupBy("conv_id", "depth").agg(
        F.max("length").alias("length"), F.max("words").alias("words"), F.max("x").alias("x"), F.max("y").alias("y"),
        *[F.coalesce(F.bit_xor(f"above_{c}"), F.lit(0)).alias(name) for c, name in (("x", "up_a"), ("y", "up_b"))])
    return named.select("conv_id", "depth", "length", "words", "up_a", "up_b",
                        F.col("up_a").bitwiseXOR(F.col("x")).alias("a"), F.col("up_b").bitwiseXOR(F.col("y")).alias("b"))


def _with_totals(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Sums of ``leaf`` and ``saved`` over the subtree of each node (a, b)."""
    levels = F.concat(F.array(F.lit(-1)), _levels(F.col("length"), F.col("depth"), beyond=True))
    below = nodes.withColumn("level", F.explode(levels)).groupBy("conv_id", "level", _cut("level")).agg(
        F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    above = members.withColumn("level", F.explode(F.concat(F.array(F.lit(-1)), _levels(F.col("length"), F.col("depth"), beyond=False))))
    return above.withColumn("cut", _cut("level")).join(below, ["conv_id", "level", "cut"]).groupBy("a", "b").agg(
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of numbered turns (conv_id, place, role, text), see ``number_turns``.

    ``conversations`` lists all conv_ids where some have no turns; those end at
    the root. A node's saved tokens are the words that need no second reading if
    each shared turn is read once: (n_convs - 1) times the words of its last
    turn, summed over its subtree. Without conversations there is no node.
    """
    folder = new_work_dir(turns.sparkSession, "conversation-trie")
    texts = [F.xxhash64(F.lit(seed), "role", "text").alias(f"role_text_{seed}") for seed in (1, 2)]
    turns = stored(turns.select("conv_id", F.col("place").cast("long").alias("depth"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), *texts), folder, "turns")
    lengths = turns.groupBy("conv_id").agg((F.count("*") + 1).alias("length"))
    if conversations is not None:
        lengths = conversations.select("conv_id").where("conv_id is not null").distinct().join(lengths, "conv_id", "left").select(
            "conv_id", F.coalesce("length", F.lit(1)).alias("length"))
    lengths = stored(lengths, folder, "lengths")
    roots = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"),
                           F.lit(0).cast("long").alias("role_text_1"), F.lit(0).cast("long").alias("role_text_2"), "length")
    rows = stored(turns.join(lengths, "conv_id").unionByName(roots), folder, "rows")
    members = stored(_named(rows), folder, "members")

    distinct = members.groupBy("a", "b").agg(
        F.min_by(F.struct("conv_id", "length"), "conv_id").alias("smallest"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("depth", "words", "up_a", "up_b")])
    distinct = stored(distinct.select("a", "b", "smallest.*", "n_convs", "depth", "words", "up_a", "up_b"), folder, "distinct")
    children = distinct.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = distinct.join(children, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = stored(nodes.withColumns({"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")}), folder, "nodes")

    parents = distinct.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"))
    whole = nodes.join(_with_totals(nodes, members), ["a", "b"]).join(parents, ["up_a", "up_b", "depth"], "left")
    ends = members.where("depth = length - 1").select("a", "b", F.col("conv_id").alias("conversation")).join(
        distinct.select("a", "b", "conv_id", "depth"), ["a", "b"])
    return Trie(whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
                ends.select("conversation", "conv_id", "depth"))


def ends_digest(trie: Trie) -> DataFrame:
    """(conv_id, depth, ends_sha256): SHA-256 of the comma-joined ids, in ascending order, of the conversations that end at a node.

    Nodes at which none ends are left out. Ids are joined in ranges, and the
    ranges of a node pass through the hash one after another, so no list is held whole.
    """
    ranges = trie.ends.groupBy("conv_id", "depth", F.floor(F.col("conversation") / IDS_AT_ONCE).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conversation")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, done = None, None, []
        result = lambda: pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.int64()), pa.array([d[2] for d in done], pa.string())],
            names=["conv_id", "depth", "ends_sha256"])
        for batch in batches:
            for conv, depth, ids in zip(batch["conv_id"].to_pylist(), batch["depth"].to_pylist(), batch["ids"].to_pylist()):
                if (conv, depth) == node:
                    sha.update(b",")
                else:
                    done += [(*node, sha.hexdigest())] if node else []
                    node, sha = (conv, depth), hashlib.sha256()
                sha.update(ids.encode())
            yield result()
            done.clear()
        done += [(*node, sha.hexdigest())] if node else []
        yield result()

    ordered = ranges.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range")
    return ordered.select("conv_id", "depth", "ids").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")
