"""Columnar word handling shared by the text operators.

An Arrow column of texts is cut into words once, every distinct word is looked
at once, and per-document figures come from array operations on word numbers.
Texts are taken in pieces of bounded size, so memory does not grow with the
number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once.
PIECE_BYTES = 6 << 20


@dataclass
class Words:
    """Words of several texts: text ``i`` holds ``numbers[starts[i]:starts[i + 1]]``,
    each the position of a word in ``distinct``."""

    starts: np.ndarray
    numbers: np.ndarray
    distinct: pa.Array

    @property
    def texts(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def total(self, per_distinct: np.ndarray) -> np.ndarray:
        """Sum over each text's words of a value known per distinct word."""
        return sum_between(per_distinct[self.numbers], self.starts)

    def only(self, wanted: np.ndarray) -> Words:
        """The same texts without the words whose entry in ``wanted`` is false."""
        keep = wanted[self.numbers]
        running = np.concatenate([[0], np.cumsum(keep)])
        return Words(running[self.starts], self.numbers[keep], self.distinct)


def sum_between(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    running = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return running[starts[1:]] - running[starts[:-1]]


def split_words(texts: pa.Array) -> Words:
    """Words are runs of anything but space and the characters tab to carriage
    return; a null text has none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    starts = np.asarray(parts.offsets, dtype=np.int64)
    coded = parts.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
    words = Words(starts - starts[0], np.asarray(coded.indices, dtype=np.int64), coded.dictionary)
    return words.only(np.asarray(pc.greater(pc.binary_length(coded.dictionary), 0)))


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of at most PIECE_BYTES, or of one text."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + PIECE_BYTES, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def in_pieces(texts: pa.Array, figures: Callable[[pa.Array], dict[str, np.ndarray]], kinds: dict[str, pa.DataType]) -> pa.StructArray:
    """Apply ``figures`` piece by piece and return its columns as one struct column."""
    found = [figures(x) for x in pieces(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([x[k] for x in found]) if found else [], type=t) for k, t in kinds.items()],
        names=list(kinds),
    )


class WordIds:
    """Token ids of words, remembered between batches up to a number of words."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], remembered: int = 400_000):
        self.encode, self.remembered, self.known = encode, remembered, {}

    def of(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all the words one after another, and where each word's begin."""
        words = distinct.to_pylist()
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.remembered:
            self.known = {w: self.known[w] for w in words if w in self.known}
        self.known.update(zip(new, (np.array(ids, np.int32).tobytes() for ids in self.encode(new))))
        found = [self.known[w] for w in words]
        starts = np.concatenate([[0], np.cumsum([len(x) >> 2 for x in found], dtype=np.int64)])
        return np.frombuffer(b"".join(found), np.int32), starts


def spread(values: np.ndarray, starts: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[starts[n]:starts[n + 1]]`` for each n of ``numbers``, one
    after another, and the position at which each begins."""
    sizes = np.diff(starts)[numbers]
    at = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(at[-1]) + np.repeat(starts[numbers] - at[:-1], sizes)], at
