"""A SentencePiece vocabulary: pieces with log scores, byte pieces and a double-array trie.

A model file trained by byte-pair merges stores merge ranks instead of log
probabilities. Ranks follow frequency, so by Zipf's law the piece of rank r gets
the log score -log(r + 1) - log(H), where H normalises the sum to one. A model
file with real log scores keeps them.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

SPACE = "▁"
#: An unknown character costs this much more than the least likely piece.
UNKNOWN_PENALTY = 10.0
#: A pre-token: a run of space marks and the characters up to the next mark.
PRETOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def default_model() -> str:
    """The piece vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def zipf_log_scores(ranks: np.ndarray) -> np.ndarray:
    """Log scores of pieces by rank (0 is the most frequent), summing to one as probabilities."""
    return -np.log(ranks + 1.0) - np.log(np.sum(1.0 / (ranks + 1.0)))


@dataclass(frozen=True)
class Vocabulary:
    """Piece texts by id, log scores of the searchable ids, and the id of each byte's piece."""

    pieces: tuple[str, ...]
    scores: dict[str, tuple[int, float]]
    bytes: tuple[int, ...]

    @property
    def unknown_score(self) -> float:
        return min(s for _, s in self.scores.values()) - UNKNOWN_PENALTY

    @property
    def splits_at_spaces(self) -> bool:
        """Whether no piece holds a space mark after another character, so pre-tokens can be encoded alone."""
        return all(SPACE not in p.lstrip(SPACE) for p in self.scores)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file whose vocabulary has the 256 byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = tuple(model.id_to_piece(i) for i in ids)
    byte_ids = {int(pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte pieces, so it can't encode every text")
    normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    stored = np.array([model.get_score(i) for i in normal])
    if np.all(stored == np.round(stored)):
        stored = zipf_log_scores(stored.max() - stored)
    scores = {pieces[i]: (i, float(s)) for i, s in zip(normal, stored)}
    return Vocabulary(pieces, scores, tuple(byte_ids[b] for b in range(256)))


class DoubleArrayTrie:
    """Pieces over their UTF-8 bytes: state s goes by byte c to base[s] + c if check there is s.

    ``value[s]`` is the piece id that ends in state s, or -1. Walking the bytes
    of a text from one position visits every piece that starts there.
    """

    def __init__(self, words: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for word, value in words.items():
            node = 0
            for c in word:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][c]
            ends[node] = value
        room = 2 * len(children) + 512
        self.base, self.check, self.value = [0] * room, [-1] * room, [-1] * room
        self.check[0] = 0
        # A single child takes the first free cell; several look on from where the last several fitted.
        free, several, todo = 256, 1, [(0, 0)]  # from 256 on, free - byte is a valid base
        for node, state in todo:
            self.value[state] = ends[node]
            if not (kids := children[node]):
                continue
            while self.check[free] != -1:
                free += 1
            base = several if len(kids) > 1 else free - min(kids)
            while any(self.check[base + c] != -1 for c in kids):
                base += 1
            several = base if len(kids) > 1 else several
            if max(base, free) + 600 > len(self.check):
                for cells, fill in ((self.base, 0), (self.check, -1), (self.value, -1)):
                    cells.extend([fill] * len(cells))
            self.base[state] = base
            for c, child in kids.items():
                self.check[base + c] = state
                todo.append((child, base + c))


@lru_cache(maxsize=2)
def load_trie(path: str) -> DoubleArrayTrie:
    """The trie of a model file's pieces."""
    return DoubleArrayTrie({p.encode(): i for p, (i, _) in load_vocabulary(path).scores.items()})
