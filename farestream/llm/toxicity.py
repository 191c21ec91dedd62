"""Toxicity by a chain of linear classifiers.

Reviewers judge documents in several categories.  The chain predicts them one
after another: each category's logistic model sees which telling terms a text
holds and the probabilities of the categories before it.  In training, those
probabilities come from models that did not see the document (out-of-fold), so
later models learn from the kind of inputs they will get.

Terms are lower-case words and word beginnings.  Only terms whose presence goes
with a category far more, or less, often than chance enter the models; a long
text is therefore not condemned for its length.

A null or empty text holds no term and gets the chain's lowest evidence.  Without
any labelled document, or with none of a category, that category's probability is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farestream.llm.words import WordIds, Words, in_pieces, pieces, spread, split_words

EDGES = ".,;:!?\"'()[]{}<>«»„“”…-–—*_"


def terms(word: str) -> set[str]:
    """The word without punctuation around it, and its first four and five letters."""
    word = word.lower().strip(EDGES)
    return {word, word[:5] + "*", word[:4] + "*"} - {"", "*"}


@dataclass
class Chain:
    """Weights by category: one for each term, one for each earlier category, the offset."""

    categories: list[str]
    terms: list[str]
    weights: list[np.ndarray]

    def probabilities(self, present: np.ndarray) -> np.ndarray:
        """``present``: a row of zeros and ones per text."""
        found = np.zeros((len(present), 0))
        for w in self.weights:
            found = np.column_stack([found, _predict(np.column_stack([present, found]), w)])
        return found


def _predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 25) -> np.ndarray:
    """Ridge logistic regression by Newton's method; the last weight is the offset."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    if y.min(initial=1) == y.max(initial=0):  # one class only: a constant
        w[-1] = 30 if y.any() else -30
        return w
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        w -= move
        if np.abs(move).max() < 1e-4:
            break
    return w


def _incidence(words: Words, of: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and term number."""
    ids, at = spread(*of.of(words.distinct), words.numbers)
    pairs = np.unique(np.repeat(np.arange(len(words.starts) - 1), np.diff(at[words.starts])) << 32 | ids)
    return pairs >> 32, pairs & 0xFFFFFFFF


def fit_chain(texts: pa.Array, labels: np.ndarray, categories: list[str], folds: int = 4, terms_each: int = 200) -> Chain:
    """``labels``: a row of zeros and ones per text, in the order of ``categories``."""
    numbers: dict[str, int] = {}
    numbered = WordIds(lambda words: [[numbers.setdefault(t, len(numbers)) for t in terms(w)] for w in words])
    found, n, chosen = [], 0, set()
    for piece in pieces(texts):
        docs, ids = _incidence(split_words(piece), numbered)
        found.append((docs + n, ids))
        n += len(piece)
    docs, ids = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ([], [])))
    seen = np.bincount(ids, minlength=len(numbers)).astype(float)
    for y in labels.T:
        share = y.mean() if n else 0.0
        excess = np.bincount(ids, weights=y[docs], minlength=len(numbers)) - seen * share
        score = np.abs(excess) / np.sqrt(seen * share * (1 - share) + 1)
        best = np.argsort(-score, kind="stable")[:terms_each]
        chosen |= set(best[(score[best] > 4) & (seen[best] >= 3)].tolist())
    chosen = sorted(chosen)
    column = np.full(len(numbers) + 1, -1)
    column[chosen] = np.arange(len(chosen))
    present = np.zeros((n, len(chosen)))
    hit = column[ids] >= 0
    present[docs[hit], column[ids[hit]]] = 1

    fold, weights = np.arange(n) % folds, []
    for y in labels.T:
        weights.append(_logistic(present, y))
        unseen = np.zeros(n)
        for k in range(folds):
            unseen[fold == k] = _predict(present[fold == k], _logistic(present[fold != k], y[fold != k]))
        present = np.column_stack([present, unseen])
    names = list(numbers)
    return Chain(categories, [names[i] for i in chosen], weights)


def train(documents: DataFrame, labels: DataFrame, categories: list[str], max_documents: int = 8000) -> Chain:
    """Fit a chain on at most ``max_documents`` labelled documents, picked by a hash of
    ``doc_id``.  ``labels`` has ``doc_id`` and a 0/1 column per category; rows with a
    null judgement are left out."""
    order = F.xxhash64("doc_id")
    picked = (
        labels.select("doc_id", *[F.col(c).cast("double") for c in categories])
        .dropna().orderBy(order, *categories).limit(max_documents)
    )
    # The picked labels are bounded in number, so they are sent to the documents.
    rows = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    one_task = rows.repartition(1).sortWithinPartitions(order, "text")

    def fit(batches):
        found = [x for x in batches if x.num_rows]
        if found:
            table = pa.Table.from_batches(found)
            y = np.column_stack([table[c].to_numpy() for c in categories])
            chain = fit_chain(table["text"].combine_chunks(), y, categories)
            yield pa.RecordBatch.from_pydict({"terms": [chain.terms], "weights": [[w.tolist() for w in chain.weights]]})

    fitted = one_task.mapInArrow(fit, "terms array<string>, weights array<array<double>>").collect()
    if not fitted:
        return Chain(categories, [], [np.array([0.0] * i + [-30.0]) for i in range(len(categories))])
    return Chain(categories, list(fitted[0].terms), [np.array(w) for w in fitted[0].weights])


def probabilities(text: Column, chain: Chain) -> Column:
    """A struct holding the probability of each category for each text."""

    known = {t: i for i, t in enumerate(chain.terms)}
    held: list[WordIds] = []  # made in the worker, kept between batches

    def score(texts: pa.Array) -> dict[str, np.ndarray]:
        if not held:
            held.append(WordIds(lambda words: [[known[t] for t in terms(w) if t in known] for w in words]))
        docs, ids = _incidence(split_words(texts), held[0])
        found = np.zeros((len(texts), len(chain.categories)))
        # Dense rows are needed only for the texts that hold a term.
        some, row = np.unique(docs, return_inverse=True)
        present = np.zeros((len(some) + 1, len(known)))
        present[row, ids] = 1
        scored = chain.probabilities(present)
        found[:] = scored[-1]
        found[some] = scored[:-1]
        return dict(zip(chain.categories, found.T))

    @F.arrow_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def run(texts: pa.Array) -> pa.Array:
        return in_pieces(texts, score, {c: pa.float64() for c in chain.categories})

    return run(text)
