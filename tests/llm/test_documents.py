"""Text operators against plain Python versions, on made-up texts with odd rows among them."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from farestream.llm import byte_pairs, fertility, simhash, token_planes, toxicity

# Made up to be awkward: blanks of many kinds, contractions, marks, other scripts, runs.
ODD = [
    None, "", " ", "a", "\n\n", "It's  a\n\n test's 'tis,  isn't it?!  ", "x" * 300, " " * 150 + "end", "!'s 's''s ''ll",
    "naïve Straße ΑΣ ΌΣΟΣ. été İI", "日本語のテキスト。漢字", "a b c　d", "1,234.56 a.b.c ... x.", "<|endoftext|> </w> ▁", "😀😀 👩‍👩‍👧 \x00\x07",
    "one two three one two three", "same line\nsame line\n\n \nsame line \nother", "A.B,c. D,", "#tag $5 50% a|b <i>", "tab\tvt\x0bff\x0ccr\rfs\x1cgs\x1dend",
]


def texts(n: int = 60, seed: int = 3) -> list[str | None]:
    draw = random.Random(seed)
    parts = [x for x in ODD if x] + ["the", " cat", "\n", "  ", "'s", "don't", ".", ", ", "ß", "99"]
    return ODD + ["".join(draw.choice(parts) for _ in range(draw.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", None if i % 5 else "s", 0) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).cache()


def test_token_shards_hold_what_the_tokenizer_gives(spark, documents, tmp_path):
    import tokenizers

    path, direct = str(tmp_path / "shards"), tokenizers.Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    direct.encode_special_tokens = True
    token_planes.write(documents, path, shard_ids=500)
    found = {r.doc_id: r for r in token_planes.read(spark, path).collect()}
    start = 0
    for i, text in enumerate(texts()):
        ids = [*direct.encode(text or "", add_special_tokens=False).ids, 2]
        expected = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == expected, text
        start += len(ids)
    assert len(found) == len(texts())


def test_marks_after_any_letter_give_the_tokenizers_ids():
    import tokenizers

    file = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    direct, draw = tokenizers.Tokenizer.from_file(file), random.Random(8)
    letters = [chr(c) for c in range(0x20000) if chr(c).isalpha()]
    words = [f"a{x}{mark}b" for x in letters for mark in ".,"]
    words += ["".join(draw.choice(letters[:3000] + list("..,,  ")) for _ in range(20)) for _ in range(2000)]
    (ids, lengths), = token_planes.encode(pa.array(words), file, 2)
    expected = [[*x.ids, 2] for x in direct.encode_batch(words, add_special_tokens=False)]
    assert lengths.tolist() == list(map(len, expected))
    assert ids.tolist() == [i for x in expected for i in x]


def test_shard_reads_any_stretch():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1000, dtype=np.uint32)
    shard = token_planes.Shard(token_planes.pack(ids, np.array([300, 700]), block=64))
    assert shard.lengths.tolist() == [300, 700]
    for a, b in [(0, 1000), (0, 0), (63, 65), (640, 641), (999, 1000), (5, 5000)]:
        assert np.array_equal(shard.ids(a, b), ids[a:b])
    assert len(token_planes.Shard(token_planes.pack(ids[:0], np.zeros(0, int))).ids()) == 0


@pytest.mark.parametrize("chunk,overlap", [(40, 16), (7, 7), (65_536, 4_096)])
def test_divided_texts_encode_like_whole_ones(documents, chunk, overlap):
    encoding = byte_pairs.encoding(byte_pairs.ranks_file(None))
    found = byte_pairs.encode(documents, ["doc_id"], chunk=chunk, overlap=overlap)
    rows = found.select("doc_id", "ids", byte_pairs.decoded(F.col("ids")).alias("text")).collect()
    assert len(rows) == len(texts())
    for r in rows:
        text = texts()[r.doc_id] or ""
        assert r.ids == encoding.encode_ordinary(text), text
        assert bytes(r.text) == text.encode()


def _split(text: str | None) -> list[str]:
    return [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text or "").split(" ") if w]


def test_quality_measures_match_plain_counts(documents):
    rows = documents.select("doc_id", fertility.measures(F.col("text")).alias("m")).collect()
    import sentencepiece

    import tokenizers

    model = sentencepiece.SentencePieceProcessor(model_file=os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    joined = tokenizers.Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    joined.encode_special_tokens = True
    entropy = lambda ids: -sum(k / len(ids) * np.log2(k / len(ids)) for k in Counter(ids).values())
    for r in rows:
        text = texts()[r.doc_id] or ""
        words = _split(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, k in Counter(windows).items() if k > 1}
        lines = [x for x in text.split("\n") if _split(x)]
        ids = [i for w in words for i in model.encode(w)]
        falls_back, parts = [model.is_byte(i) for i in ids], joined.encode(text, add_special_tokens=False)
        single = [i for i, token in zip(parts.ids, parts.tokens) if len(token.removesuffix("</w>")) == 1]
        assert r.m.n_words == len(words)
        assert r.m.word_chars == sum(map(len, words))
        assert r.m.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.m.n_dup_lines == len(lines) - len(set(lines))
        assert r.m.n_repeat_words == len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})
        assert r.m.n_tokens == len(ids)
        assert r.m.chars_per_token == pytest.approx(sum(map(len, words)) / max(1, len(ids)))
        assert r.m.byte_share == pytest.approx(sum(falls_back) / max(1, len(ids)))
        assert r.m.entropy == pytest.approx(entropy(ids), abs=1e-9)
        assert r.m.single_share == pytest.approx(len(single) / max(1, len(parts.ids)))
        assert r.m.single_entropy == pytest.approx(entropy(single), abs=1e-9)


def test_quality_rules_reject_badly_covered_text(spark):
    draw = random.Random(1)
    prose = " ".join(draw.choice("the river runs past old stone houses and green fields toward a quiet harbour town".split()) for _ in range(200))
    noise = " ".join("".join(chr(draw.randint(0x1F300, 0x1F5FF)) for _ in range(6)) + "zq" for _ in range(200))
    rows = spark.createDataFrame([(0, prose), (1, noise), (2, "too short"), (3, None)], "doc_id int, text string")
    kept = rows.withColumn("m", fertility.measures(F.col("text"))).select("doc_id", fertility.kept(F.col("m")).alias("kept")).collect()
    assert {r.doc_id: r.kept for r in kept} == {0: True, 1: False, 2: False, 3: False}


def test_quality_rules_reject_random_letters(spark):
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randint(2, 8)))
    rows = spark.createDataFrame([(" ".join(word() for _ in range(200)),) for _ in range(50)], "text string")
    assert rows.where(fertility.kept(fertility.measures(F.col("text")))).count() == 0


def test_quality_rules_agree_with_reviewers(spark, sf01):
    # The bands were set on documents with even ids; these have odd ones.
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("doc_id % 2 = 1").select("doc_id", "quality").distinct()
    texts_ = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").join(labels, "doc_id").repartition(8)
    m = F.col("m")
    measured = texts_.withColumn("m", fertility.measures(F.col("text"))).where(~fertility.base_failed(m))
    found = {r.quality: r for r in measured.groupBy("quality").agg(F.count("*").alias("n"), F.sum(fertility.kept(m).cast("int")).alias("kept")).collect()}
    assert found[0].n > 100 and found[0].kept == 0
    assert found[1].n > 1000 and found[1].kept > 0.998 * found[1].n


def _plain_simhash(text: str | None) -> int:
    words = _split("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _reachable(found: dict[int, int]) -> dict[int, int]:
    """Smallest id reachable over links of up to three bits, by comparing all pairs."""
    least = {i: i for i in found}
    changed = True
    while changed:
        changed = False
        for i in found:
            for j in found:
                if least[j] < least[i] and (found[i] ^ found[j]).bit_count() <= 3:
                    least[i], changed = least[j], True
    return least


def test_near_duplicate_groups_match_all_pairs(documents):
    found = {r.doc_id: r for r in simhash.groups(documents).collect()}
    expected = {i: _plain_simhash(t) for i, t in enumerate(texts())}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == expected
    assert {i: r.component_id for i, r in found.items()} == _reachable(expected)


@pytest.mark.parametrize("crowd", [4, 16_384])
def test_links_connect_chains_and_crowds(spark, crowd):
    draw, values = random.Random(5), []
    for _ in range(6):  # walks of small steps, and clouds around a point
        x = draw.getrandbits(64)
        for _ in range(25):
            x ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
            values.append(x)
            values.append(values[0] ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    rows = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in simhash.components(simhash.links(rows, crowd=crowd)).collect()}
    expected = _reachable({signed(v): v for v in set(values)})
    assert {signed(v): roots.get(signed(v), signed(v)) for v in values} == expected


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d", 7), (2, "a b c d", 8), (2, "a b c d", 8), (3, "w x y z q", 9), (4, None, 1), (5, "", 2)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int"))
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "a b c d", 7), (3, "w x y z q", 9), (4, None, 1)]


def test_no_group_is_lost_where_ids_are_null_or_repeated(spark):
    rows = [(1, "a b c d"), (None, "a b c d"), (None, "k l m n"), (None, "k l m n"), (None, "s t u v w"), (1, "w x y z q"), (2, "w x y z q")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(1, "a b c d"), (1, "w x y z q"), (None, "k l m n"), (None, "s t u v w")]
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_chain_finds_unseen_toxic_texts(spark):
    # Made-up texts; the insults are invented words.
    draw = random.Random(2)
    plain = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 7))) for _ in range(300)]

    def text(kind: int) -> str:
        words = [draw.choice(plain) for _ in range(draw.randint(5, 400))]
        insults = [[], ["grobnik", "Grobnikal!"], ["zultkop"]][kind]
        for w in insults:
            words.insert(draw.randrange(len(words)), w)
        return " ".join(words)

    kinds = [draw.choice([0, 0, 0, 1, 2]) for _ in range(900)]
    rows = [(i, text(k), int(k == 1), int(k > 0)) for i, k in enumerate(kinds)]
    data = spark.createDataFrame([*rows, (900, None, None, 1), (901, "", 0, 0)], "doc_id long, text string, insult int, toxic int")
    chain = toxicity.train(data.select("doc_id", "text"), data.where("doc_id < 450 or doc_id >= 900").select("doc_id", "insult", "toxic"), ["insult", "toxic"])
    found = data.select("doc_id", "insult", "toxic", toxicity.probabilities(F.col("text"), chain).alias("p")).where("doc_id >= 450").collect()
    right = [(r.p.insult >= 0.5) == bool(r.insult) and (r.p.toxic >= 0.5) == bool(r.toxic) for r in found if r.doc_id < 900]
    assert sum(right) / len(right) > 0.98
    assert all(r.p.toxic < 0.5 for r in found if r.doc_id >= 900)


def test_chain_without_labels_finds_nothing(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    chain = toxicity.train(documents, none, ["toxic"])
    assert documents.where(toxicity.probabilities(F.col("text"), chain)["toxic"] >= 0.5).count() == 0


def test_later_models_see_out_of_fold_probabilities():
    texts_, first = pa.array([f"w{i % 7} x{i % 3}" for i in range(80)]), np.arange(80) % 7 == 0
    chain = toxicity.fit_chain(texts_, np.stack([first, first], axis=1).astype(float), ["a", "b"])
    assert len(chain.weights[1]) == len(chain.weights[0]) + 1  # terms, the first category, the offset
    assert chain.weights[1][-2] > 0
