"""Language of each word in mixed text, and of whole documents.

A linear-chain conditional random field labels every word that has a letter.  It
knows a word by its beginnings and endings, the character pairs and triples in
it, and the languages whose lexicon holds it; learned transitions say how likely
the next word is in the same language.  Forward-backward gives each word's
language probabilities with the whole text taken into account.

Scripts without spaces write whole sentences in one run of characters.  A run of more than
``LONGEST`` characters therefore counts as several words, each of that length at most.

The model learns from sentences put together from documents of known languages,
so that it sees changes of language.  Null texts and texts without a letter have no
word to label; their language is ``und`` with score 0, as is everybody's if there
is nothing to learn from.  Between equally likely languages the first by name is taken.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farestream.llm.words import WordIds, Words, in_pieces, spread, split_words

BUCKETS = 1 << 16
LONGEST = 40
UNKNOWN = "und"


def bare(word: str) -> str:
    return word.lower().strip(".,;:!?\"'()[]{}<>«»„“”…-–—*_|")


def features(word: str, lexicon: dict[str, list[int]]) -> list[int]:
    """Numbers of the word's affixes, character n-grams and lexicon entries."""
    word = bare(word)
    raw = f"^{word}$".encode()
    grams = {raw[i : i + n] for n in (2, 3) for i in range(len(raw) - n + 1)}
    affixes = {raw[:n] for n in (4, 5)} | {raw[-n:] for n in (4, 5)}
    return [zlib.crc32(g) % BUCKETS for g in grams | affixes] + [BUCKETS + i for i in lexicon.get(word, ())]


@dataclass
class Field:
    languages: list[str]
    lexicon: dict[str, list[int]]  # word: numbers of its languages
    weights: np.ndarray  # a row for each feature
    moves: np.ndarray  # log weight of going from one language to another


def _lanes(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word goes if the first words of all texts come first, then the second
    ones and so on, longest text first; and the number of texts that have a t-th word."""
    sizes = np.diff(starts)
    rank = np.empty(len(sizes), np.int64)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
    within = np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)
    active = np.bincount(within)
    before = np.concatenate([[0], np.cumsum(active)])
    return before[within] + np.repeat(rank, sizes), active


def forward_backward(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of each word, and the expected number of moves between
    languages.  ``scores`` has the log weight of each language for each word."""
    if not len(scores):
        return scores, np.zeros_like(moves)
    place, active = _lanes(starts)
    x = np.empty_like(scores)
    x[place] = np.exp(scores - scores.max(axis=1, keepdims=True))
    x += 1e-30
    go, ends = np.exp(moves), np.cumsum(active)
    ahead, back = np.empty_like(x), np.ones_like(x)
    now = None
    for t, (n, end) in enumerate(zip(active, ends)):
        now = x[end - n : end] if t == 0 else now[:n] @ go * x[end - n : end]
        now = now / now.sum(axis=1, keepdims=True)
        ahead[end - n : end] = now
    expected = np.zeros_like(moves)
    for t in range(len(active) - 1, 0, -1):
        n, end = active[t], ends[t]
        later = back[end - n : end] * x[end - n : end]
        first = end - n - active[t - 1]
        pairs = later @ go.T
        scale = (ahead[first : first + n] * pairs).sum(axis=1, keepdims=True)
        expected += (ahead[first : first + n] / scale).T @ later * go
        back[first : first + n] = pairs / pairs.sum(axis=1, keepdims=True)
    both = ahead * back
    both /= both.sum(axis=1, keepdims=True)
    return both[place], expected


def _emissions(ids: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the feature weights of each distinct word; every word has a feature."""
    return np.add.reduceat(weights[ids], starts[:-1], axis=0) if len(ids) else np.zeros((0, weights.shape[1]))


def with_letters(texts: pa.Array) -> Words:
    """The words of each text that have a letter, those longer than LONGEST in pieces."""
    words = split_words(texts)
    if (pc.max(pc.utf8_length(words.distinct)).as_py() or 0) > LONGEST:
        words = split_words(pc.replace_substring_regex(texts, rf"([^ \t-\r]{{{LONGEST}}})", r"\1 "))
    return words.only(np.asarray(pc.match_substring_regex(words.distinct, r"\pL")))


def fit(texts: pa.Array, labels: list[str], steps: int = 50, seed: int = 7) -> Field:
    """Learn from ``texts``, each wholly in the language of its label."""
    languages = sorted(set(labels))
    words, draw, n = with_letters(texts), np.random.default_rng(seed), len(languages)
    label = np.array([languages.index(x) for x in labels], np.int64)[words.texts]

    spoken = [bare(w) for w in words.distinct.to_pylist()]
    counts = [Counter() for _ in languages]
    seen, times = np.unique(label * max(1, len(spoken)) + words.numbers, return_counts=True)
    for key, k in zip(seen.tolist(), times.tolist()):
        counts[key // len(spoken)][spoken[key % len(spoken)]] += k
    lexicon: dict[str, list[int]] = {}
    for i, c in enumerate(counts):
        for word, k in c.most_common(5000):
            if k >= 5:
                lexicon.setdefault(word, []).append(i)

    # Spans of 3 to 30 words change places, and every 60 or so words make a sequence.
    total = len(words.numbers)
    cuts = np.union1d(np.cumsum(draw.integers(3, 31, size=total // 3 + 1)), words.starts)
    cuts = np.concatenate([[0], cuts[(cuts > 0) & (cuts < total)], [total]])
    spans = draw.permutation(len(cuts) - 1)
    order, at = spread(np.arange(total), cuts, spans)
    label, numbers = label[order], words.numbers[order]
    starts = np.unique(np.concatenate([at[:-1:4], [total]]))

    ids, feature_starts = WordIds(lambda ws: [features(w, lexicon) for w in ws]).of(words.distinct)
    of = np.repeat(np.arange(len(spoken)), np.diff(feature_starts))
    weights, moves = np.zeros((BUCKETS + n, n)), np.zeros((n, n))
    inner = np.ones(total, bool)
    inner[starts[:-1]] = False
    follow = np.flatnonzero(inner)
    gold_moves = np.bincount(label[follow - 1] * n + label[follow], minlength=n * n).reshape(n, n)
    gold = np.eye(n)[label]
    # Adam on the mean log likelihood.
    means = [[np.zeros_like(w), np.zeros_like(w)] for w in (weights, moves)]
    for step in range(1, steps + 1 if total else 1):
        scores = _emissions(ids, feature_starts, weights)[numbers]
        found, expected = forward_backward(scores, starts, moves)
        by_word = np.stack([np.bincount(numbers, weights=(gold - found)[:, i], minlength=len(spoken)) for i in range(n)], axis=1)
        slope = np.stack([np.bincount(ids, weights=by_word[of, i], minlength=len(weights)) for i in range(n)], axis=1)
        for w, g, m in zip((weights, moves), (slope / total - 1e-6 * weights, (gold_moves - expected) / total), means):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g * g
            w += 0.1 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    return Field(languages, lexicon, weights.astype(np.float32), moves)


def train(documents: DataFrame, each: int = 100, characters: int = 1 << 22) -> Field:
    """Fit on whole documents of every value of ``lang``, picked by a hash: at most ``each``, of at
    most ``characters`` together."""
    usable = documents.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("doc_id").alias("h"))
    # One number for each language the model will tell apart.
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return Field([], {}, np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)))
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, (2 * each + 20) / size)).otherwise(share)
    few = usable.where(F.pmod("h", F.lit(1 << 30)) < share * (1 << 30))
    order = Window.partitionBy("lang").orderBy("h", "text")
    picked = few.where(F.length("text") <= characters).withColumn("n", F.row_number().over(order)).where(F.col("n") <= each)
    picked = picked.withColumn("so_far", F.sum(F.length("text")).over(order)).where(F.col("so_far") <= characters)
    table = picked.select("text", "lang").orderBy("lang", "n").toArrow()
    return fit(table["text"].combine_chunks(), table["lang"].to_pylist())


def label_words(texts: pa.Array, field: Field, known: WordIds) -> tuple[Words, np.ndarray]:
    """The words with a letter, and each one's language probabilities."""
    words = with_letters(texts)
    used, numbers = np.unique(words.numbers, return_inverse=True)
    words = Words(words.starts, numbers, words.distinct.take(pa.array(used)))
    scores = _emissions(*known.of(words.distinct), field.weights)
    return words, forward_backward(scores[words.numbers].astype(np.float64), words.starts, field.moves)[0]


def document_language(text: Column, field: Field) -> Column:
    """A struct of ``lang``, the language most words are in by their probabilities, and
    ``score``, its mean probability over the words."""
    kinds = {"lang": pa.string(), "score": pa.float64()}
    names = np.array([*field.languages, UNKNOWN], object)
    held: list[WordIds] = []

    def figures(piece: pa.Array) -> dict[str, np.ndarray]:
        if not field.languages:
            return {"lang": np.full(len(piece), UNKNOWN, object), "score": np.zeros(len(piece))}
        if not held:
            held.append(WordIds(lambda ws: [features(w, field.lexicon) for w in ws]))
        words, found = label_words(piece, field, held[0])
        sizes = np.diff(words.starts)
        total = np.stack([np.bincount(words.texts, weights=p, minlength=len(piece)) for p in found.T], axis=1)
        best = np.where(sizes > 0, total.argmax(axis=1), len(names) - 1)
        return {"lang": names[best], "score": np.clip(total.max(axis=1) / np.maximum(sizes, 1), 0, 1)}

    @F.arrow_udf("lang string, score double")
    def run(texts: pa.Array) -> pa.Array:
        return in_pieces(texts, figures, kinds)

    return run(text)


def word_languages(text: Column, field: Field) -> Column:
    """For each text an array of its words that have a letter, with ``lang`` and ``score``."""
    held: list[WordIds] = []

    @F.arrow_udf("array<struct<word:string,lang:string,score:double>>")
    def run(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(WordIds(lambda ws: [features(w, field.lexicon) for w in ws]))
        rows = []
        for x in texts:
            words, found = label_words(pa.array([x.as_py()], pa.string()), field, held[0])
            best = found.argmax(axis=1) if len(found) else []
            spoken = words.distinct.take(pa.array(words.numbers)).to_pylist()
            rows.append([{"word": w, "lang": field.languages[b], "score": float(p[b])} for w, b, p in zip(spoken, best, found)])
        return pa.array(rows, pa.list_(pa.struct([("word", pa.string()), ("lang", pa.string()), ("score", pa.float64())])))

    return run(text)
