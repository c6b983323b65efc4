"""SentencePiece encoding and decoding of whole documents.

Encoding finds the best-scoring segmentation of a text into vocabulary pieces:
Unigram Viterbi over a double-array trie. Spaces become the mark U+2581, with
one mark put before the text; characters that no piece covers are written as
byte pieces, and so is a U+2581 of the text itself, so decoding always gives
back the exact text. Runs on each executor in Arrow batches; a word's best
segmentation is kept for the next time that the word occurs.

Null text gives null ids; an empty text has no ids. Lone surrogates can't occur
in Spark strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.llm.pieces import PRETOKEN, SPACE, DoubleArrayTrie, Vocabulary, default_model, load_trie, load_vocabulary

#: Pre-tokens whose segmentation one Python worker keeps, and the longest that it keeps.
CACHED_WORDS, CACHED_LENGTH = 400_000, 64


class Codec(dict):
    """Encodes texts to piece ids and back. As a dict it maps pre-tokens to their ids as int32 bytes."""

    def __init__(self, vocabulary: Vocabulary, trie: DoubleArrayTrie):
        super().__init__()
        self.vocabulary, self.trie = vocabulary, trie
        self.score = {i: s for i, s in vocabulary.scores.values()}
        self.unknown = vocabulary.unknown_score
        self.alone = vocabulary.splits_at_spaces
        self.own_mark = np.array([vocabulary.bytes[b] for b in SPACE.encode()], np.int32).tobytes()
        self.as_bytes = [None] * len(vocabulary.pieces)
        for b, i in enumerate(vocabulary.bytes):
            self.as_bytes[i] = bytes([b])
        for p, (i, _) in vocabulary.scores.items():
            self.as_bytes[i] = p.replace(SPACE, " ").encode()

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.best_pieces(word), np.int32).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def best_pieces(self, word: str) -> list[int]:
        """Piece ids of the segmentation with the highest sum of log scores (the first found, on a tie)."""
        data = word.encode()
        base, check, value, score = self.trie.base, self.trie.check, self.trie.value, self.score
        n = len(data)
        best = [-np.inf] * (n + 1)
        came: list[tuple[int, int]] = [(0, -1)] * (n + 1)
        best[0] = 0.0
        start = 0
        while start < n:
            lead = data[start]
            width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            so_far, state, end, whole = best[start], 0, start, False
            while end < n:
                to = base[state] + data[end]
                if check[to] != state or not base[state]:
                    break
                state, end = to, end + 1
                if (piece := value[state]) >= 0:
                    whole = whole or end == start + width
                    if (total := so_far + score[piece]) > best[end]:
                        best[end], came[end] = total, (start, piece)
            if not whole and (total := so_far + self.unknown) > best[start + width]:
                best[start + width], came[start + width] = total, (start, -1)
            start += width
        out: list[int] = []
        end = n
        while end:
            start, piece = came[end]
            if piece >= 0:
                out.append(piece)
            else:
                out += [self.vocabulary.bytes[b] for b in reversed(data[start:end])]
            end = start
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        if not text:
            return np.empty(0, np.int32)
        parts: list[bytes] = []
        for k, part in enumerate(text.split(SPACE)):
            marked = part.replace(" ", SPACE)
            parts += [self.own_mark] if k else []
            marked = marked if k else SPACE + marked
            parts += map(self.__getitem__, PRETOKEN.findall(marked) if self.alone else [marked])
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids: space marks become spaces, byte pieces their bytes, the leading mark goes."""
        out = b"".join(map(self.as_bytes.__getitem__, ids.tolist()))
        return out[1:].decode("utf-8")


def shared_codec(vocabulary_file: str, shipped) -> Codec:
    """One codec for each Python worker; ``shipped`` is the broadcast vocabulary and its trie."""
    if _CODECS.get("file") != vocabulary_file:
        _CODECS.update(file=vocabulary_file, codec=Codec(*shipped.value))
    return _CODECS["codec"]


_CODECS: dict = {}


def _list_array(parts: list[np.ndarray | None]) -> pa.Array:
    sizes = [0 if p is None else len(p) for p in parts]
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    values = np.concatenate([p for p in parts if p is not None] or [np.empty(0, np.int32)])
    return pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()), mask=pa.array([p is None for p in parts]))


def encode_column(df: DataFrame, text: str = "text", ids: str = "piece_ids", decoded: str | None = None,
                  model: str | None = None) -> DataFrame:
    """Add the piece ids of a text column (array<int>) and, if named, the text decoded from them.

    An existing column of a new column's name is replaced. The vocabulary and
    its trie are broadcast: their size is that of the model file, whatever the input's.
    """
    path = model or default_model()
    shipped = df.sparkSession.sparkContext.broadcast((load_vocabulary(path), load_trie(path)))
    # The text travels last, apart from the columns that are kept.
    source = df.withColumn("_encoded_text", F.col(text)).drop(ids, *([decoded] if decoded else []))
    source = source.select(*[c for c in source.columns if c != "_encoded_text"], "_encoded_text")
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(ids, T.ArrayType(T.IntegerType())),
                           *([T.StructField(decoded, T.StringType())] if decoded else [])])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(path, shipped)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = texts.slice(at, ROWS_AT_ONCE).to_pylist()
                parts = [None if t is None else codec.encode(t) for t in some]
                columns = [*(c.slice(at, ROWS_AT_ONCE) for c in batch.columns[:-1]), _list_array(parts)]
                if decoded:
                    columns.append(pa.array([None if p is None else codec.decode(p) for p in parts], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return source.mapInArrow(encode, schema)


#: Rows encoded before their ids are handed on.
ROWS_AT_ONCE = 500
