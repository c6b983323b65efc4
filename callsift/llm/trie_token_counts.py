"""Token counts of whole documents, computed once per shared prefix of distinct words.

The count of a text is the number of pieces in its best segmentation under a
unigram vocabulary (the length of what ``sentencepiece_codec`` writes). Words
share many prefixes, so each worker keeps its distinct pre-tokens in a trie
whose nodes hold the forward score and piece count of the prefix they spell: a
new word only costs the steps beyond the longest prefix seen before.

Null and empty texts have 0 tokens and 0 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.llm.pieces import PRETOKEN, SPACE, Vocabulary, default_model, load_vocabulary

#: Trie nodes that one Python worker keeps before it starts a new trie.
MOST_NODES = 1_500_000
#: Longer words are counted on their own, without entering the trie.
LONGEST_SHARED = 64


class PrefixCounts(dict):
    """Maps a pre-token to its piece count, by a trie of all prefixes seen.

    Nodes are numbers. ``children`` has a node's child by character, ``best`` and
    ``pieces`` have the log score and the piece count of its prefix's best
    segmentation. Flat tables hold no containers that Python's garbage collector
    would visit again and again.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        # Every ending of a piece: its own score, or minus infinity if it's no piece itself.
        self.endings = dict.fromkeys((p[k:] for p in vocabulary.scores for k in range(1, len(p))), float("-inf"))
        self.endings.update((p, s) for p, (_, s) in vocabulary.scores.items())
        self.unknown = vocabulary.unknown_score
        self.alone = vocabulary.splits_at_spaces
        self.forget()

    def forget(self) -> None:
        """Start an empty trie; node 0 is the root."""
        self.clear()
        self.children: dict[int, int] = {}
        self.best, self.pieces = [0.0], [0]

    def __missing__(self, word: str) -> int:
        if len(self.best) >= MOST_NODES:
            self.forget()
        shared = len(word) <= LONGEST_SHARED
        children, node, known = self.children, 0, 0
        best, pieces = [0.0], [0]  # of each prefix of the word
        if shared:
            for character in word:
                after = children.get(node << 21 | ord(character))
                if after is None:
                    break
                node, known = after, known + 1
                best.append(self.best[node])
                pieces.append(self.pieces[node])
        endings = self.endings
        for end in range(known + 1, len(word) + 1):
            top, count = float("-inf"), 0
            for start in range(end - 1, -1, -1):
                score = endings.get(word[start:end])
                if score is None:  # no piece ends like this, so no longer one does
                    break
                if (total := best[start] + score) >= top:  # the longer piece wins a tie
                    top, count = total, pieces[start] + 1
            if top < best[-1] + self.unknown and endings.get(word[end - 1], top) == float("-inf"):
                top, count = best[-1] + self.unknown, pieces[-1] + len(word[end - 1].encode())
            best.append(top)
            pieces.append(count)
            if shared:
                children[node << 21 | ord(word[end - 1])] = node = len(self.best)
                self.best.append(top)
                self.pieces.append(count)
        if shared:
            self[word] = pieces[-1]
        return pieces[-1]

    def count(self, text: str) -> tuple[int, int]:
        """Tokens and words (pre-tokens) of a text."""
        tokens = words = 0
        for k, part in enumerate(text.split(SPACE) if text else ()):
            marked = part.replace(" ", SPACE) if k else SPACE + part.replace(" ", SPACE)
            found = PRETOKEN.findall(marked) if self.alone else [marked]
            words += len(found)
            tokens += sum(map(self.__getitem__, found)) + (len(SPACE.encode()) if k else 0)
        return tokens, words


_COUNTERS: dict = {}


def count_tokens(df: DataFrame, text: str = "text", tokens: str = "n_tokens", words: str = "n_words",
                 model: str | None = None) -> DataFrame:
    """Add the token and word counts of a text column; existing columns of these names are replaced.

    The text column itself is dropped, since counts are usually joined to or
    summed by other columns. The vocabulary, whose size is the model file's, is
    broadcast.
    """
    path = model or default_model()
    shipped = df.sparkSession.sparkContext.broadcast(load_vocabulary(path))
    source = df.withColumn("_counted_text", F.col(text)).drop(text, tokens, words)
    source = source.select(*[c for c in source.columns if c != "_counted_text"], "_counted_text")
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(tokens, T.LongType()), T.StructField(words, T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if _COUNTERS.get("file") != path:
            _COUNTERS.update(file=path, counter=PrefixCounts(shipped.value))
        counter = _COUNTERS["counter"]
        for batch in batches:
            found = [counter.count(t.as_py() or "") for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([t for t, _ in found], pa.int64()), pa.array([w for _, w in found], pa.int64())],
                names=schema.fieldNames())

    return source.mapInArrow(count, schema)
