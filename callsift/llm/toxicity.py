"""Toxicity scores from averaged subword embeddings and a linear softmax, trained jointly in numpy.

A word is the bag of its character n-grams, so misspelt and inflected forms that
were never seen share most of their vectors with known ones. The embeddings of a
passage's n-grams are averaged and go through a linear softmax over (clean,
toxic). A document's score is that of its most toxic passage: a few words can
make a long text toxic, and an average over all of it would hide them.

Training uses the same rule: in each step only a document's top passage learns
the document's label. Labels are read from a bounded sample (``most_per_class``
documents of each class, chosen by hash); scoring reads every text whole. Null
and empty texts get the score of the bias alone, which is below any passage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS, DIMENSIONS = 1 << 17, 4
NGRAMS = (3, 4, 5)
#: Consecutive words that are averaged together.
PASSAGE = 4
#: Documents of each class that the model learns from at most.
MOST_PER_CLASS = 1000
#: N-grams in fewer training documents say nothing, so that no document is learnt by heart.
LEAST_DOCUMENTS = 3
STEPS, RATE, DECAY = 50, 0.05, 1e-6
#: Documents with at least this score count as toxic.
TOXIC_FROM = 0.7
#: Distinct words whose sums one Python worker keeps.
CACHED_WORDS = 500_000


def subwords(word: str) -> list[int]:
    """Buckets of the character n-grams of a lower-case word, with marks at its ends."""
    marked = f"<{word}>"
    return [zlib.crc32(marked[i : i + n].encode()) % BUCKETS for n in NGRAMS for i in range(len(marked) - n + 1)] or [zlib.crc32(marked.encode()) % BUCKETS]


@dataclass(frozen=True)
class ToxicityModel:
    """The softmax margin (toxic minus clean) of each n-gram bucket, and the margin's bias."""

    margins: np.ndarray
    bias: float


def fit(texts: list[str], toxic: np.ndarray, seed: int = 5) -> ToxicityModel:
    """Train embeddings and softmax together with Adam on the top passage of each document."""
    known: dict[str, int] = {}
    docs = [[known.setdefault(w, len(known)) for w in t.lower().split()] for t in texts]
    some = np.array([bool(d) for d in docs], bool)
    docs, y = [d for d in docs if d], toxic[some].astype(float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 8.0 if len(y) and y.all() else -8.0)
    grams = [subwords(w) for w in known]
    gram_count = np.array([len(g) for g in grams])
    gram_start = np.concatenate([[0], np.cumsum(gram_count)[:-1]])
    flat = np.concatenate([np.array(g) for g in grams])
    seen = np.zeros((2, BUCKETS))
    for d, label in zip(docs, y):
        seen[int(label), np.unique(np.concatenate([grams[w] for w in set(d)]))] += 1
    useful = seen.sum(0) >= LEAST_DOCUMENTS
    words = np.concatenate([np.array(d) for d in docs])
    starts = np.concatenate([at + np.arange(0, len(d), PASSAGE) for at, d in zip(np.cumsum([0, *map(len, docs[:-1])]), docs)])
    per_doc = np.array([-(-len(d) // PASSAGE) for d in docs])
    first = np.concatenate([[0], np.cumsum(per_doc)[:-1]])
    ends = np.append(starts[1:], len(words))
    size = np.add.reduceat(gram_count[words], starts)
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))

    rng = np.random.default_rng(seed)
    # Embeddings start along the softmax's direction by their n-gram's log odds, so the first top passages make sense.
    odds = np.log((seen[1] + 0.5) / (y.sum() + 1)) - np.log((seen[0] + 0.5) / (len(y) - y.sum() + 1))
    softmax = rng.normal(0, 1, (DIMENSIONS, 2))
    along = softmax[:, 1] - softmax[:, 0]
    embedding = np.outer(np.where(useful, odds, 0), along / (along @ along)) + rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)) * useful[:, None]
    parts = [embedding, softmax, np.array([0.0, -1.0])]
    first_moment, second_moment = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, STEPS + 1):
        embedding, softmax, bias = parts
        direction = softmax[:, 1] - softmax[:, 0]
        by_word = np.add.reduceat((embedding @ direction)[flat], gram_start)
        margin = np.add.reduceat(by_word[words], starts) / size
        peak = np.maximum.reduceat(margin, first)
        tops = np.flatnonzero(margin == np.repeat(peak, per_doc))
        tops = tops[np.unique(np.repeat(np.arange(len(docs)), per_doc)[tops], return_index=True)[1]]
        error = weight * (1 / (1 + np.exp(-(peak + bias[1] - bias[0]))) - y)
        # Each n-gram of a top passage has an equal part in its average.
        chosen = np.concatenate([words[a:b] for a, b in zip(starts[tops], ends[tops])])
        share = np.repeat(error / size[tops], (ends - starts)[tops])
        at = np.concatenate([grams[w] for w in chosen])
        pull = np.bincount(at, np.repeat(share, gram_count[chosen]), BUCKETS) * useful
        by_class = embedding.T @ pull
        slopes = [np.outer(pull, direction) + DECAY * embedding, np.stack([-by_class, by_class], 1), np.array([-1, 1]) * error.sum()]
        for p, g, m, v in zip(parts, slopes, first_moment, second_moment):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    embedding, softmax, bias = parts
    return ToxicityModel((embedding @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


class Scorer(dict):
    """Maps a lower-case word to (sum of its n-grams' margins, their number) and scores texts."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.margins, self.bias = model.margins, model.bias

    def __missing__(self, word: str) -> tuple[float, int]:
        at = subwords(word)
        value = float(self.margins[at].sum()), len(at)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value

    def score(self, text: str | None) -> float:
        """Probability of the toxic class for the text's most toxic passage."""
        words = (text or "").lower().split()
        margin = self.bias
        if words:
            sums = np.array([self[w] for w in words])
            total = np.add.reduceat(sums, np.arange(0, len(words), PASSAGE), axis=0)
            margin += float((total[:, 0] / total[:, 1]).max())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_on_labels(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
                  most_per_class: int = MOST_PER_CLASS) -> ToxicityModel:
    """Train on the labelled documents; a document with contradicting labels counts as toxic.

    At most ``most_per_class`` documents of each class, those with the smallest
    hash of their key, come to the driver.
    """
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("_toxic"))
    order = [F.xxhash64(key), F.col(key)]
    chosen = chosen.where("_toxic = 1").orderBy(*order).limit(most_per_class).union(
        chosen.where("_toxic = 0").orderBy(*order).limit(most_per_class))
    # The chosen keys are few by their documented bound, so they can go to every executor.
    rows = (docs.select(key, F.col(text).alias("_text")).join(F.broadcast(chosen), key)
            .groupBy(key, "_toxic").agg(F.min("_text").alias("_text")).orderBy(key).collect())
    return fit([r["_text"] or "" for r in rows], np.array([r["_toxic"] for r in rows], int))


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the toxicity score of a text column; an existing column of that name is replaced."""
    shipped = df.sparkSession.sparkContext.broadcast(model)
    source = df.withColumn("_scored_text", F.col(text)).drop(score)
    source = source.select(*[c for c in source.columns if c != "_scored_text"], "_scored_text")
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(score, T.DoubleType())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shipped.value)
        for batch in batches:
            scores = [scorer.score(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=schema.fieldNames())

    return source.mapInArrow(rate, schema)
