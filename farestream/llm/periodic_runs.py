"""Periodic runs of words: stretches of a text that repeat with a period.

A run is a stretch of consecutive words in which words ``period`` apart are equal, that
no neighbouring word extends, and that is at least ``FEWEST_WORDS`` words and
``FEWEST_TIMES`` periods long.  Its period is the smallest the stretch has.

Every run holds a Lyndon word of one period's length that is the longest beginning at its
place, under the order of the words or its reverse.  So each place of a text gives at most
two candidate periods; how far a candidate reaches to both sides is the longest common
extension of two places, which is the string depth of the lowest common ancestor of two
leaves of a suffix tree: the tree of the text for the right side, that of its reversal for
the left.  Ancestors are found in constant time as minima of an Euler tour.

Only stretches whose words all occur again soon enough can lie in a run.  They are told by
the distance of each word to its last occurrence, and trees are built of them alone.

Texts are taken whole; memory grows with the longest repetitive stretch of a single text.
A null text, or one without a word, has no runs and collapses to an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from farestream.llm.words import Words, pieces, split_words

FEWEST_WORDS, FEWEST_TIMES = 6, 4


class SuffixTree:
    """Suffix tree by Ukkonen's algorithm, of numbers from 1 closed by a 0."""

    def __init__(self, text: list[int]):
        self.size = n = len(text)
        self.symbols = symbols = max(text) + 1
        starts, ends, links, suffixes, edges = [0], [0], [0], [-1], {}
        node, edge, length, waiting = 0, 0, 0, 0
        for i, symbol in enumerate(text):
            unlinked, waiting = 0, waiting + 1
            while waiting:
                if not length:
                    edge = i
                key = node * symbols + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(starts)
                    starts.append(i)
                    ends.append(n)
                    links.append(0)
                    suffixes.append(i - waiting + 1)
                    if unlinked:
                        links[unlinked] = node
                    unlinked = 0
                else:
                    below = min(ends[child], i + 1) - starts[child]
                    if length >= below:
                        node, edge, length = child, edge + below, length - below
                        continue
                    middle = starts[child] + length
                    if text[middle] == symbol:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    split = edges[key] = len(starts)
                    starts += starts[child], i
                    ends += middle, n
                    links += 0, 0
                    suffixes += -1, i - waiting + 1
                    starts[child] = middle
                    edges[split * symbols + text[middle]] = child
                    edges[split * symbols + symbol] = split + 1
                    if unlinked:
                        links[unlinked] = split
                    unlinked = split
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    edge, length = i - waiting + 1, length - 1
        self.suffixes, self.lengths = suffixes, (np.array(ends) - starts).tolist()
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        self.below = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        self.from_ = np.searchsorted(keys[order], np.arange(len(starts) + 1) * symbols).tolist()

    def tour(self) -> None:
        """Walk round the tree: ``depths`` are the string depths met on the way, ``seen`` says
        when each suffix's leaf was, and ``order`` lists the suffixes as they were met."""
        depths, seen, order = [], [0] * self.size, []
        lengths, suffixes, below, from_ = self.lengths, self.suffixes, self.below, self.from_
        todo = [(0, 0, from_[0])]
        while todo:
            node, depth, child = todo.pop()
            depths.append(depth)
            if child < from_[node + 1]:
                todo.append((node, depth, child + 1))
                node = below[child]
                suffix = suffixes[node]
                if suffix < 0:
                    todo.append((node, depth + lengths[node], from_[node]))
                else:
                    seen[suffix] = len(depths)
                    depths.append(depth + lengths[node])
                    order.append(suffix)
        self.depths, self.seen, self.order = np.array(depths, np.int32), np.array(seen), order

    def reversed_order(self) -> list[int]:
        """The suffixes in order if the order of all numbers but 0 were reversed."""
        order, todo, suffixes, below, from_ = [], [0], self.suffixes, self.below, self.from_
        while todo:
            node = todo.pop()
            if suffixes[node] >= 0:
                order.append(suffixes[node])
                continue
            children = below[from_[node] : from_[node + 1]]
            # The last pushed is met first: an edge that begins with the closing 0 is the first child.
            first = children[0]
            ends_here = suffixes[first] >= 0 and self.lengths[first] == 1
            todo += children[1:] + [first] if ends_here else children
        return order

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common beginning of the suffixes from ``a`` and from ``b``."""
        left, right = np.minimum(self.seen[a], self.seen[b]), np.maximum(self.seen[a], self.seen[b]) + 1
        level = np.frexp(right - left)[1] - 1  # the largest power of two within the stretch
        found, least = np.zeros(len(a), np.int64), self.depths
        for k in range(int(level.max(initial=-1)) + 1):
            # ``least`` holds the minima of all stretches of 2 ** k; two of them cover a query's.
            asked = np.flatnonzero(level == k)
            found[asked] = np.minimum(least[left[asked]], least[right[asked] - (1 << k)])
            least = np.minimum(least[: -(1 << k)], least[1 << k :]) if len(least) > 1 << k else least
        return found


def longest_lyndon(order: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word beginning at each place: up to the next smaller suffix."""
    n = len(order)
    rank = [0] * n
    for i, suffix in enumerate(order):
        rank[suffix] = i
    following, larger = [n] * n, []
    for i, own in enumerate(rank):
        while larger and rank[larger[-1]] > own:
            following[larger.pop()] = i
        larger.append(i)
    return np.array(following) - np.arange(n)


def runs_of(numbers: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs of a sequence, by start and period."""
    n = len(numbers)
    text = np.unique(numbers, return_inverse=True)[1] + 1
    ahead, back = SuffixTree([*text.tolist(), 0]), SuffixTree([*text[::-1].tolist(), 0])
    ahead.tour()
    back.tour()
    start = np.tile(np.arange(n), 2)
    period = np.concatenate([longest_lyndon(order)[:-1] for order in (ahead.order, ahead.reversed_order())])
    # Suffix n holds only the closing 0, and so does suffix n of the reversal, which stands for the place before the first.
    right = ahead.common(start, start + period)
    left = back.common(n - start, n - start - period)
    found = np.stack([start - left, left + period + right, period], axis=1)
    found = found[found[:, 1] >= np.maximum(FEWEST_WORDS, FEWEST_TIMES * period)]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repetitive(words: Words) -> Iterator[tuple[int, int]]:
    """Stretches of word positions, each within one text, that hold all runs.

    In a run of period q, all words but the first q occur again after at most q words.  With q
    between t / 2 and t, the run thus shows as a stretch of words met again within t words
    that is long enough, and begins at most t words before it."""
    n, texts = len(words.numbers), words.texts
    order = np.argsort(texts * (len(words.distinct) + 1) + words.numbers, kind="stable")
    same = (words.numbers[order][1:] == words.numbers[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    since = np.full(n, n + 1)
    since[order[1:][same]] = np.diff(order)[same]
    change, longest, t = np.zeros(n + 1, np.int64), np.diff(words.starts).max(initial=0), 1
    while True:
        smallest = t // 2 + 1
        least = max(FEWEST_WORDS, FEWEST_TIMES * smallest) - smallest
        if t == 1:
            least = FEWEST_WORDS - 1
        if least > longest:
            break
        edges = np.flatnonzero(np.diff(np.concatenate([[False], since <= t, [False]]).astype(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        long = ends - begins >= least
        begins, ends = begins[long], ends[long]
        np.add.at(change, np.maximum(begins - t, words.starts[texts[begins]]), 1)
        np.add.at(change, ends, -1)
        t *= 2
    covered = np.cumsum(change[:-1]) > 0
    parts = np.where(covered, texts, -1)
    borders = np.flatnonzero(np.diff(np.concatenate([[-1], parts, [-1]])))
    for a, b in zip(borders[:-1], borders[1:]):
        if covered[a]:
            yield int(a), int(b)


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _found(texts: pa.Array) -> pa.StructArray:
    """Runs and collapsed text of each text."""
    words = split_words(texts)
    found = [np.zeros((0, 3), np.int64)]
    for a, b in repetitive(words):
        found.append(runs_of(words.numbers[a:b]) + [a, 0, 0])
    runs = np.concatenate(found)
    dropped = np.zeros(len(words.numbers) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped[:-1]) == 0
    places = np.concatenate([[0], np.cumsum(kept)])[words.starts]
    left = pa.ListArray.from_arrays(places.astype(np.int32), words.distinct.take(pa.array(words.numbers[kept])))
    owner = np.searchsorted(words.starts, runs[:, 0], side="right") - 1
    columns = [runs[:, 0] - words.starts[owner], runs[:, 1], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(RUN))
    per_text = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(per_text, rows), pc.binary_join(left, " ")], names=["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """A struct of the text's ``runs`` (array of ``start``, counted in words from 0, ``length``
    and ``period``, in that order) and its ``collapsed`` words: each run is cut back to its
    first period, and the words left are joined by one space."""

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_found(x) for x in pieces(texts)] or [_found(texts)])

    return run(text)
