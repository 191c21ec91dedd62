"""Periodic runs against comparing all words at all distances, on word sequences made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from farestream.llm import periodic_runs, queries


def all_runs(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        start = 0
        for i in range(n):
            if i + q >= n or words[i] != words[i + q]:
                end = min(i + q, n)
                stretch = words[start:end]
                smaller = any(stretch[r:] == stretch[:-r] for r in range(1, q))
                if end - start >= max(6, 4 * q) and not smaller:
                    found.append((start, end - start, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(draw: random.Random, longest: int, kinds: list[int]) -> list[str]:
    words: list[str] = []
    while len(words) < draw.randint(0, longest):
        if draw.random() < 0.25 and words:
            words += (words[-draw.randint(1, 9) :] * 12)[: draw.randint(1, 50)]
        else:
            words.append(f"w{draw.randint(0, draw.choice(kinds))}")
    return words


def test_runs_of_short_sequences():
    draw = random.Random(5)
    for _ in range(1500):
        words = made_up(draw, 60, [1, 2, 5]) or ["one"]
        assert [tuple(r) for r in periodic_runs.runs_of(np.array(words))] == all_runs(words), words


def test_runs_and_collapsed_texts_of_documents(spark):
    draw = random.Random(6)
    texts = {i: made_up(draw, 120, [1, 5, 50, 500]) for i in range(200)} | {200: ["a"] * 5, 201: ["a"] * 6, 202: ["x", "y"] * 300}
    rows = [(i, draw.choice([" ", "\n\n", "\t "]).join(w), "extra") for i, w in texts.items()] + [(-1, None, None), (-2, " \x0b ", "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(3)
    found = {r.doc_id: r for r in queries.run_digests(documents).collect()}
    for i, words in (texts | {-1: [], -2: []}).items():
        runs, got = all_runs(words), found[i]
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        left = " ".join(w for k, w in enumerate(words) if k not in dropped)
        most = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert got.n_runs == len(runs)
        assert (got.start, got.length, got.period) == (most or (None,) * 3)
        assert got.exponent_milli == (1000 * most[1] // most[2] if most else None)
        assert got.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{q}\n" for a, b, q in runs).encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_no_documents_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(periodic_runs.periodic_runs(F.col("text"))).count() == 0
