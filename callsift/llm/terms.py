"""Terms of texts, and sets of items (queries, test questions) in blocks that fit into a worker's memory.

A term is a maximal run of ASCII letters, digits and characters beyond ASCII,
with A-Z lower-cased. In UTF-8 every byte of the latter is above 127, so terms
can be told apart by single bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

#: Each byte of a term by its lower-case form, every other byte by a space.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def item_blocks(items: DataFrame, key: str, text: str, most_terms: int) -> Iterator[list[tuple[Any, list[bytes]]]]:
    """(key, terms) of all items that have terms, in lists of at most ``most_terms`` terms, or one longer item.

    The items stream through the driver, which holds one list at a time. Repeated
    rows count once.
    """
    block, size = [], 0
    for name, content in items.select(key, text).distinct().toLocalIterator():
        own = terms(content)
        if size and size + len(own) > most_terms:
            yield block
            block, size = [], 0
        if own:
            block.append((name, own))
            size += len(own)
    if block:
        yield block


def term_numbers(block: list[tuple[Any, list[bytes]]]) -> dict[bytes, int]:
    """The distinct terms of a block, numbered from 1."""
    return {term: i for i, term in enumerate(dict.fromkeys(t for _, own in block for t in own), 1)}


def numbered(found: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each term, 0 where it has none."""
    get = numbers.get
    return np.fromiter((get(t, 0) for t in found), np.int64, len(found))
