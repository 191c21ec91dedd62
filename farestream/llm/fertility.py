"""Quality rules on how well public tokenizer vocabularies fit a text.

Ordinary text of a script costs a typical number of tokens.  Text that a
vocabulary covers badly (random characters, damaged encodings, binary dumps)
breaks into many short tokens or falls back to single bytes, and text made of
few distinct pieces has a low token entropy.  Two vocabularies are asked: one of word pieces
for characters per token and entropy, and one of bytes joined to words for the share of
single bytes, since the marks that junk is strewn with (``$$$``, table bars) stay single there.

Each script has bands outside of which a document is rejected.  A secret or a number in a
short text also breaks into bytes, but into many different ones, while junk repeats a few:
many single bytes count against a text only if their entropy is low, too.  Plain word and
line counts come along, and documents that fail those basic rules are rejected before the
bands count.

A null or empty text has all counts zero, fails the basic rules and is rejected.  Repeated
rows are measured alike, each for itself.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from farestream.llm.token_planes import word_ids
from farestream.llm.words import WordIds, Words, in_pieces, spread, split_words

MEASURES = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "script": pa.string(),
    "n_tokens": pa.int64(),
    "chars_per_token": pa.float64(),
    "byte_share": pa.float64(),
    "entropy": pa.float64(),
    "single_share": pa.float64(),
    "single_entropy": pa.float64(),
}
MEASURES_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, n_tokens long, chars_per_token double, byte_share double, entropy double, single_share double, single_entropy double"
)
# The second vocabulary begins with every byte, alone and at the end of a word.
SINGLE_BYTES = 512
SCRIPTS = ["Latin", "Cyrillic", "Greek", "Arabic", "Han"]


@dataclass(frozen=True)
class Band:
    """What a script's texts must keep to: code points per token, the largest share of tokens
    that fall back to a byte, the least entropy of the token ids in bits, and the largest
    share of single bytes in the second vocabulary, which counts for texts whose single
    bytes have an entropy of at most ``single_entropy``."""

    chars_per_token: tuple[float, float]
    byte_share: float
    entropy: float
    single_share: float = 1.0
    single_entropy: float = 4.0


# The vocabularies cover Latin script with whole word parts, and the first Cyrillic; of Greek,
# Arabic and Han it has single characters, and bytes for the rarer ones.  Clean reviewed
# documents in Latin script have 1.7 characters per token or more, random letters 1.4 to 1.6.
# Rejected ones have 0.26 single bytes per token or more, with an entropy below 4 bits; of the clean
# ones, one in a thousand has.
BANDS = {
    "Latin": Band((1.62, 12.0), 0.1, 2.5, 0.25),
    "Cyrillic": Band((1.1, 12.0), 0.25, 2.5),
    "Greek": Band((0.7, 12.0), 0.5, 2.5),
    "Arabic": Band((0.7, 12.0), 0.5, 2.5),
    "Han": Band((0.3, 12.0), 0.9, 2.5),
    "other": Band((0.25, 12.0), 1.0, 2.5),
}


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[WordIds, np.ndarray]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return WordIds(lambda words: model.encode(words, num_threads=1)), is_byte


def repeated_window_words(words: Words, width: int = 3) -> np.ndarray:
    """Words of each text lying in a window of three words that the text holds twice or more."""
    n, numbers, texts = len(words.numbers), words.numbers, words.texts
    covered = np.zeros(n, bool)
    if n >= width:
        inside = texts[: n - width + 1] == texts[width - 1 :]
        base = max(2, len(words.distinct))
        # Two words make an exact number below 2**63, which is renumbered to add the third.
        pair = np.unique(numbers[:-1] * base + numbers[1:], return_inverse=True)[1]
        window = pair[: n - width + 1] * base + numbers[width - 1 :]
        order = np.argsort(window, kind="stable")
        order = order[inside[order]]
        same = (window[order][1:] == window[order][:-1]) & (texts[order][1:] == texts[order][:-1])
        repeated = np.zeros(len(order), bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        for k in range(width):
            covered[order[repeated] + k] = True
    return np.bincount(texts[covered], minlength=len(words.starts) - 1)


def repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def token_entropy(ids: np.ndarray, texts: np.ndarray, n_texts: int) -> np.ndarray:
    """Entropy in bits of each text's token ids."""
    seen, counts = np.unique(texts << 32 | ids, return_counts=True)
    of = seen >> 32
    total = np.bincount(of, weights=counts, minlength=n_texts)
    share = counts / total[of]
    return np.bincount(of, weights=-share * np.log2(share), minlength=n_texts)


def measure(texts: pa.Array, vocabulary: str, byte_vocabulary: str) -> dict[str, np.ndarray]:
    words, n = split_words(texts), len(texts)
    lengths = np.asarray(pc.utf8_length(words.distinct), dtype=np.int64)
    count = lambda pattern: words.total(np.asarray(pc.count_substring_regex(words.distinct, pattern), dtype=np.int64))
    letters = np.stack([count(rf"\p{{{s}}}") for s in SCRIPTS])
    script = np.where(letters.max(0) > 0, np.array(SCRIPTS)[letters.argmax(0)], "other")

    known, is_byte = _vocabulary(vocabulary)
    ids, at = spread(*known.of(words.distinct), words.numbers)
    ids, starts = ids.astype(np.int64), at[words.starts]
    tokens = np.diff(starts)
    of = np.repeat(np.arange(n), tokens)
    chars = words.total(lengths)
    parts, at = spread(*word_ids(byte_vocabulary).of(words.distinct), words.numbers)
    owner = np.repeat(np.arange(n), np.diff(at[words.starts]))
    single = parts < SINGLE_BYTES
    return {
        "n_words": np.diff(words.starts),
        "word_chars": chars,
        "n_symbols": count(r"[#*$%&|<>]"),
        "n_dup_lines": np.array([repeated_lines(x) for x in texts.to_pylist()], np.int64),
        "n_repeat_words": repeated_window_words(words),
        "script": script.astype(object),
        "n_tokens": tokens,
        "chars_per_token": chars / np.maximum(tokens, 1),
        "byte_share": np.bincount(of, weights=is_byte[ids], minlength=n) / np.maximum(tokens, 1),
        "entropy": token_entropy(ids, of, n),
        "single_share": np.bincount(owner, weights=single, minlength=n) / np.maximum(np.bincount(owner, minlength=n), 1),
        "single_entropy": token_entropy(parts[single].astype(np.int64), owner[single], n),
    }


def measures(text: Column, vocabulary: str | None = None, byte_vocabulary: str | None = None) -> Column:
    """A struct of MEASURES for each text.  ``vocabulary`` is a SentencePiece model with byte
    fallback and ``byte_vocabulary`` a tokenizers file of bytes joined to words; every
    executor must be able to open both."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    byte_path = byte_vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    @F.arrow_udf(MEASURES_DDL)
    def run(texts: pa.Array) -> pa.Array:
        return in_pieces(texts, lambda x: measure(x, path, byte_path), MEASURES)

    return run(text)


def base_failed(m: Column) -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def in_band(m: Column, bands: dict[str, Band] = BANDS) -> Column:
    """Whether the measures lie inside the bands of the text's script."""
    fits = F.lit(False)
    for script, band in bands.items():
        fits |= (
            (m["script"] == script)
            & m["chars_per_token"].between(*band.chars_per_token)
            & (m["byte_share"] <= band.byte_share)
            & (m["entropy"] >= band.entropy)
            & ((m["single_share"] <= band.single_share) | (m["single_entropy"] > band.single_entropy))
        )
    return fits


def kept(m: Column, bands: dict[str, Band] = BANDS) -> Column:
    return ~base_failed(m) & in_band(m, bands)
