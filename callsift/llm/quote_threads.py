"""Conversations from messages that quote each other, as mail and forum replies do.

A line that starts with ``>`` marks is quoted, one level for each mark. Lines of
one level in a row are a passage, and an empty line starts a new one. Passages and
their sentences are normalised (letter case, white space), hashed, and looked up
among what earlier messages of the same channel said themselves. So a reply may
quote all of a message, parts of it, or several messages, also with other line breaks.

* A passage counts as found if at least half of its text is found, so a common
  closing line under an unknown text links nothing.
* Of several messages that said the same the first counts. A text is also hashed
  together with what it quotes, which tells equal short answers apart.
* A reply answers the latest of the messages that it quotes at the lowest level found.

Links are followed to the start of each conversation, doubling the distance in each
step, which gives every message its conversation and its depth.

Only built-in column functions are used. Null and empty texts quote nothing and
are never an original. A message that quotes only unknown texts, or later ones,
starts a conversation of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.llm.components import stored
from callsift.session import new_work_dir

_MARKS, _EMPTY = r"^(?:\s*>)*", r"^[\s>]*$"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def passages(text: Column) -> Column:
    """All lines of a text as an array of passages (level, lines)."""
    def cut(lines: Column, levels: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: (i == 0) | (F.get(levels, i) != F.get(levels, i - 1)) | F.get(lines, i).rlike(_EMPTY))
        return let(starts, lambda at: F.transform(at, lambda start, i: F.struct(
            F.get(levels, start).alias("level"), F.slice(lines, start + 1, F.coalesce(F.get(at, i + 1), F.size(lines)) - start).alias("lines"))))

    marks = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"\s", ""))
    return let(F.split(F.coalesce(text, F.lit("")), "\n"), lambda lines: let(F.transform(lines, marks), lambda levels: cut(lines, levels)))


def covers(lines: Column) -> Column:
    """The ways to look a passage up: by the sentences of each line, by sentences across line breaks, and as a whole.

    Each is an array of different texts without quote marks, letter case and white space. A passage without text has none.
    """
    plain = lambda found: F.array_distinct(F.filter(F.transform(found, lambda s: F.regexp_replace(s, r"\s+", "")), lambda s: s != ""))
    sentences = lambda text: F.split(text, r"(?<=[.!?])\s+")
    return let(F.transform(lines, lambda line: F.regexp_replace(F.lower(line), _MARKS, "")), lambda bare: F.filter(F.array_distinct(F.array(
        plain(F.flatten(F.transform(bare, sentences))), plain(sentences(F.array_join(bare, " "))), plain(F.array(F.array_join(bare, ""))))), lambda c: F.size(c) > 0))


def units(text: Column) -> Column:
    """Array of (level, place, cover, total, units) for each cover of each passage, and for the text together with what it quotes.

    ``place`` is the passage's position in ``passages``, ``units`` has hash and
    length of each text of the cover, and ``total`` is the sum of the lengths.
    """
    def entry(level: Column, place: Column, number: Column, cover: Column) -> Column:
        return F.struct(level.alias("level"), place.alias("place"), number.alias("cover"), F.aggregate(cover, F.lit(0), lambda n, part: n + F.length(part)).alias("total"),
                        F.transform(cover, lambda part: F.struct(F.xxhash64(part).alias("hash"), F.length(part).alias("chars"))).alias("units"))

    def with_context(found: Column) -> Column:
        # A passage's last cover is its whole text.
        said = lambda level: F.array_join(F.transform(F.filter(found, lambda p: p["level"] == level), lambda p: F.element_at(p["covers"], -1)[0]), "")
        both = F.transform(F.array(F.lit(0), F.lit(1)), lambda level: F.struct(level.alias("level"), said(level).alias("said"), said(level + 1).alias("quoted")))
        return F.concat(
            F.flatten(F.transform(found, lambda p: F.transform(p["covers"], lambda cover, number: entry(p["level"], p["place"], number, cover)))),
            F.transform(F.filter(both, lambda b: b["said"] != ""), lambda b: entry(b["level"], F.lit(-1), F.lit(0), F.array(F.concat_ws(">", b["said"], b["quoted"])))))

    parts = F.transform(passages(text), lambda p, i: F.struct(p["level"].alias("level"), i.alias("place"), covers(p["lines"]).alias("covers")))
    return let(F.filter(parts, lambda p: F.size(p["covers"]) > 0), with_context)


def without_found(text: Column, found: Column) -> Column:
    """A text without the quoted passages at these places, and without empty quoted lines."""
    stays = lambda p, i: (p["level"] == 0) | (~F.coalesce(F.array_contains(found, i), F.lit(False)) & F.exists(p["lines"], lambda line: ~line.rlike(_EMPTY)))
    return F.trim(F.array_join(F.flatten(F.transform(F.filter(passages(text), stays), lambda p: p["lines"])), "\n"))


def link_quotations(messages: DataFrame, key: str = "message_id", channel: str = "channel", order: str = "sent", text: str = "text") -> DataFrame:
    """Messages with ``conversation`` (key of its first message), ``reply_to``, ``depth``, and the text without quotations.

    Quoted passages that no earlier message said stay in the text, as they stand
    nowhere else. Keys must be unique and not null. Sorting by conversation, depth
    and ``order`` gives the conversations in the order of their replies.
    """
    folder = new_work_dir(messages.sparkSession, "quote-threads")
    # The caller's columns get numbers as names meanwhile, so they can't clash with those used here.
    kept = {c: f"_kept_{i}" for i, c in enumerate(messages.columns) if c.lower() not in ("conversation", "reply_to", "depth", text.lower())}
    rows = stored(messages.select(*[F.col(c).alias(k) for c, k in kept.items()], F.col(key).alias("node"), F.col(channel).alias("_channel"),
                                  F.col(order).alias("_at"), F.col(text).alias("_text"), units(F.col(text)).alias("_units")), folder, "hashed")
    passage = rows.select("node", "_channel", "_at", F.inline("_units"))
    every = passage.select("node", "_channel", "_at", "level", "place", "cover", "total", F.inline("units"))
    # One original for each text and channel, so a text that everybody sends doesn't multiply.
    originals = every.where("level = 0").groupBy(F.col("_channel").alias("_place"), F.col("hash").alias("_hash"), F.col("chars").alias("_chars")).agg(
        F.min(F.struct(F.col("_at").alias("at"), F.col("node").alias("key"))).alias("_original"))
    found = every.where("level > 0").join(originals, F.col("_channel").eqNullSafe(F.col("_place")) & (F.col("hash") == F.col("_hash")) & (F.col("chars") == F.col("_chars")))
    answered = found.where(F.col("_original.at") < F.col("_at")).groupBy("node", "place", "cover", "level", "total").agg(
        F.sum("chars").alias("chars"), F.max("_original").alias("original")).where("2 * chars >= total")
    links = stored(answered.groupBy("node").agg(
        F.max(F.struct((-F.col("level")).alias("nearest"), "original")).alias("best"), F.collect_list(F.when(F.col("chars") >= F.col("total"), F.col("place"))).alias("found"),
    ).select("node", F.col("best.original.key").alias("reply_to"), "found"), folder, "links")

    # (node, up, steps, done): ``up`` is ``steps`` replies above. If it answers nobody, the path is done and isn't followed further.
    following, finished, step = links.select("node", F.col("reply_to").alias("up"), F.lit(1).cast("long").alias("steps"), F.lit(False).alias("done")), [], 0
    while True:
        above = reduce(DataFrame.union, finished, following).select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("steps").alias("more"), F.col("done").alias("ended"))
        paths = stored(following.join(above, "up", "left").select(
            "node", F.coalesce("further", "up").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.coalesce("ended", F.lit(True)).alias("done")), folder, f"paths-{step}")
        following, step = paths.where("not done"), step + 1
        finished.append(paths.where("done"))
        if following.isEmpty():
            break
    paths = reduce(DataFrame.union, finished)

    threads = rows.join(links, "node", "left").join(paths.select("node", "up", "steps"), "node", "left").select(
        *kept.values(), without_found(F.col("_text"), F.col("found")).alias("_left"), "reply_to",
        F.coalesce("up", "node").alias("conversation"), F.coalesce("steps", F.lit(0)).alias("depth"))
    return threads.select(*[F.col(k).alias(c) for c, k in kept.items()], F.col("_left").alias(text), "reply_to", "conversation", "depth")
