"""Page, address, mixing, language and vector operators against plain Python versions."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farestream.llm import mixing, nearest, url_filter, word_languages, wrappers

# Made-up pages of one host: the same template around different articles.
FRAME = (
    "<html><head><title>T</title><script>if (a < b) document.write('<p>no</p>')</script></head><body>"
    "<div>Site slogan</div><nav><ul><li><a href=/>Home</a><li>News</ul></nav>{}<footer>&copy; us</footer></body></html>"
)


def page(body: str) -> str:
    return FRAME.format(body)


PAGES = [
    (1, "http://a.org/1", page("<article><h1>One &amp; two</h1><p>First  <b>bold</b>\n text<p>Second<br>line</article>"), "One & two\n\nFirst bold text\n\nSecond line"),
    (2, "http://a.org/2", page("<article><h1>Other</h1><div class='ad box'>Buy!</div><p>Text</p><section id=comments><p>me too</p></section></article>"), "Other\n\nText"),
    (3, "http://b.org/1", page("<div><p>No article element</p></div>"), "No article element"),
    (4, "http://b.org/2", page("<div><p>Another text</p><p>And more</p></div>"), "Another text\n\nAnd more"),
    (5, "http://c.org/", None, ""),
    (6, None, "", ""),
    (7, "http://a.org/3", "plain words, no markup <3 &eacute;", "plain words, no markup <3 é"),
    (8, "http://d.org/", "<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
    (9, "http://a.org/1", page("<article><h1>One &amp; two</h1><p>First  <b>bold</b>\n text<p>Second<br>line</article>"), "One & two\n\nFirst bold text\n\nSecond line"),
    (10, "http://e.org/", "<p>unclosed <!-- comment", "unclosed"),
]


@pytest.mark.parametrize("parts", [1, 5])
def test_main_text_of_pages(spark, parts):
    rows = spark.createDataFrame([(i, u, h, "x") for i, u, h, _ in PAGES], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in wrappers.extract(rows.repartition(parts)).collect()}
    assert found == {i: t for i, _, _, t in PAGES}


def test_alignment_makes_optional_repeated_and_slots():
    one, two = (wrappers.wrapper(wrappers.parse(x)) for x in ("<h2>a</h2><p>x</p>", "<h2>b</h2><hr><div>z</div><p>x</p><p>y</p>"))
    assert wrappers.align(one, two) == [["h2", "", [["#", "", None]]], ["div", "?", two[1][2]], ["p", "+", [["#", "", None]]]]
    pairs = wrappers.wrapper(wrappers.parse("<dt>a</dt><dd>1</dd><dt>b</dt><dd>2</dd><dt>c</dt><dd>3</dd>"))
    assert [x[:2] for x in pairs] == [["(dt,dd)", "+"]]


def test_asides_are_left_out_wherever_they_are():
    read = lambda body: wrappers.main_text(body, wrappers.site_of(body))
    for depth in (10, 99, 150, 2000):
        deep = "<div>" * depth + "<nav>Menu</nav><div class=ad><p>Buy</p></div><p>Text</p>" + "</div>" * depth + "<p>After</p>"
        assert read(deep) == "Text\n\nAfter", depth
    assert read("<p>one <a class='share'>tweet</a> two</p>") == "one two"
    assert read("<div>one <span class=ad>x <span>y</span> <div>z</div></span> two<p>three</p></div>") == "one\n\ntwo\n\nthree"
    assert read("<div><p>one <span class=ad>never closed</p><p>two</p></div>") == "one\n\ntwo"
    assert read("<span class=notice>All there is</span>") == "All there is"
    assert read("<article><p>a</p><section class=related-work><p>b</p></section><ul class=related-posts><li>c</ul></article>") == "a\n\nb"


def test_wrappers_of_varied_pages_stay_small():
    draw = random.Random(2)
    pages = [f"<h1>Site</h1>" + "".join(f"<div class=x{draw.choice('abcdefghijklmnop')}{draw.choice('abcdefghijklmnop')}>t{i}</div>" for _ in range(6)) for i in range(1500)]
    site = wrappers.site_of(pages[0])
    for other in pages[1:]:
        site = wrappers.merged_sites(site, wrappers.site_of(other))
    assert len(site[2]) <= wrappers.MOST_OPTIONAL + 2
    assert wrappers.main_text(pages[0], site) == "\n\n".join(["t0"] * 6)


def texts_of_host(*pages: str) -> list[str]:
    site = wrappers.site_of(pages[0])
    for other in pages[1:]:
        site = wrappers.merged_sites(site, wrappers.site_of(other))
    return [wrappers.main_text(p, site) for p in pages]


def test_only_text_on_all_pages_of_a_host_is_template():
    assert texts_of_host("<div><h1>T</h1><p>x</p><p>x</p></div>") == ["T\n\nx\n\nx"]
    shared = [f"<div>Slogan</div><section>{x}</section>" for x in ("<p>one</p><h2>shared</h2>", "<p>two</p><h2>shared</h2>", "<p>three</p>")]
    assert texts_of_host(*shared) == ["one\n\nshared", "two\n\nshared", "three"]
    assert texts_of_host(shared[2], shared[2]) == ["Slogan\n\nthree"] * 2


def test_names_of_elements_around_the_text_do_not_remove_it():
    for start, end in [
        ('<body class="has-sidebar">', "</body>"), ('<article class="post comments-open">', "</article>"), ('<article class="comments">', "</article>"),
        ('<div class="header"><article>', "</article></div><div>other</div>"), ("<form><main>", "</main></form>"), ('<div class="widget">', "</div>"),
    ]:
        page_ = f"{start}<p>text</p><div class='share-buttons'>Share</div>{end}"
        assert texts_of_host(page_) == ["text" if "widget" not in start else "text\n\nShare"], start
    teaser = "<article><p>text</p></article><aside><article>teaser</article></aside>"
    assert texts_of_host(teaser) == ["text"]


def test_text_on_all_pages_is_left_out_of_articles_too():
    pages = [f"<article><h1>{x}</h1><p>about {x}</p><div>Read our terms</div></article>" for x in ("a", "b", "c")]
    assert texts_of_host(*pages) == ["a\n\nabout a", "b\n\nabout b", "c\n\nabout c"]


def test_every_source_stays_within_a_block_of_its_target(spark):
    for blocks in ([7, 2, 1], [1, 1, 1], [50, 30, 15, 4, 1], [13], [0, 3]):
        order = spark.range(1).select(mixing.due_first(F.array(*[F.lit(b).cast("long") for b in blocks]), F.lit(sum(blocks)).cast("long")).alias("o")).first().o
        done, total = [0] * len(blocks), sum(blocks)
        assert len(order) == total
        for t, x in enumerate(order, 1):
            assert x.k == done[x.s]
            done[x.s] += 1
            assert all(abs(d - b * t / total) < 1 for d, b in zip(done, blocks)), (blocks, t)


@pytest.mark.parametrize("case", ["few", "many", "light"])
def test_exact_weights_hold_over_many_rounds(spark, case):
    draw = random.Random(9)
    sources = {
        "few": [(4000, 1.0), (2500, 0.7437), (900, 0.3333), (300, 0.0512)],
        "many": [(draw.randint(1, 40), draw.random() ** 3 + 0.001) for _ in range(150)],
        "light": [(900, 1.0), (500, 1e-6), (60, 1e-100)],
    }[case]
    rows = spark.createDataFrame([(f"={i:03}", b, w) for i, (b, w) in enumerate(sources)], "source_key string, blocks long, weight double")
    found = sorted((r.place, int(r.source_key[1:]), r.block) for r in mixing.block_places(rows, resolution=50).collect())
    assert [p for p, _, _ in found] == list(range(sum(b for b, _ in sources)))
    done, target = np.zeros(len(sources)), np.zeros(len(sources))
    blocks, weights = (np.array(x, float) for x in zip(*sources))
    for _, s, block in found:
        assert block == done[s]
        done[s] += 1
        share = 1.0  # one block more, dealt by the weights of the sources that have some left
        while share > 1e-9 and (left := target < blocks - 1e-9).any():
            rate = np.where(left, weights, 0) / weights[left].sum()
            part = min(share, ((blocks - target)[left] / rate[left]).min())
            target, share = target + rate * part, share - part
        assert abs(done - target).max() < 2


def test_mix_places_every_block_once(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice([None, "", "a", "a", "b", "c"]), "x" * draw.randint(0, 90)) for i in range(800)]
    rows += [(5, rows[5][1], "again"), (900, "b", None), (None, "a", "z")]
    data = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("place", F.lit("own"))
    found = mixing.mix(data, {"a": 3.0, "b": 1.0}, block_chars=500, resolution=10).collect()
    assert len(found) == len({(r[0], r[1]) for r in rows})
    by_place: dict[int, set] = {}
    for r in found:
        by_place.setdefault(r.place, set()).add((r.source, r.block))
    assert all(len(x) == 1 for x in by_place.values())
    for source in {r[1] for r in rows}:  # a source's blocks keep their order
        places = sorted({(r.block, r.place) for r in found if r.source == source})
        assert [p for _, p in places] == sorted(p for _, p in places)
    mixed = mixing.mixed(data, {"a": 3.0}, block_chars=500)
    assert mixed.columns == data.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, data.collect()))


RULES = [url_filter.Rule(*x.split()) for x in ("allow org/", "block example.org/es/", "block example.org/en/1", "allow com/fr/", "block com/de/")]


def test_rules_and_list_judge_addresses(spark):
    cases = [
        ("https://www.Example.org/es/1?x#y", "www.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://a.com/de/1", "a.com", "/de/1", "com/de/", "block"),
        ("http://a.com/en/1", "a.com", "/en/1", None, "block"),
        ("https://www.a.com/en/1/?utm_source=q#top", "www.a.com", "/en/1/", None, "block"),
        ("http://a.com/en/1?page=2", "a.com", "/en/1", None, "allow"),
        ("http://x.org?q=://z/", "x.org", "", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id int, url string, rule string")
    listed = spark.createDataFrame([("http://a.com/en/1",), (None,), ("http://a.com/en/1/",)], "url string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge(pages, RULES, listed).collect()}
    assert found == dict(enumerate(cases))
    assert {r.verdict for r in url_filter.judge(pages, [], listed.limit(0)).collect()} == {"allow"}


def test_list_finds_all_and_only_its_addresses(spark):
    pages = spark.range(5000).select(F.col("id").alias("page_id"), F.format_string("http://h.net/%d", "id").alias("url"))
    blocked = url_filter.judge(pages, [], pages.where("page_id % 7 = 0")).where("verdict = 'block'")
    assert {r.page_id for r in blocked.collect()} == set(range(0, 5000, 7))


def test_forward_backward_matches_all_labellings():
    draw = np.random.default_rng(3)
    starts, moves = np.array([0, 4, 4, 5, 8]), draw.normal(size=(3, 3))
    scores = draw.normal(size=(8, 3))
    found, expected = word_languages.forward_backward(scores, starts, moves)
    all_moves = np.zeros((3, 3))
    for a, b in zip(starts[:-1], starts[1:]):
        weight = {
            y: math.exp(sum(scores[a + i, s] for i, s in enumerate(y)) + sum(moves[p, q] for p, q in zip(y, y[1:])))
            for y in itertools.product(range(3), repeat=b - a)
        }
        total = sum(weight.values())
        for y, w in weight.items():
            for p, q in zip(y, y[1:]):
                all_moves[p, q] += w / total
        for i in range(b - a):
            assert np.allclose(found[a + i], [sum(w for y, w in weight.items() if y[i] == s) / total for s in range(3)])
    assert np.allclose(expected, all_moves)


def test_words_of_mixed_text_get_their_languages(spark):
    # Two invented languages with endings of their own.
    draw = random.Random(6)
    word = lambda lang: "".join(draw.choice("bdgklmnprst") + draw.choice("aeiou") for _ in range(2)) + {"p": "ska", "q": "ion"}[lang]
    rows = [(i, " ".join(word(lang) for _ in range(40)), lang) for i in range(80) for lang in "pq"]
    data = spark.createDataFrame([*rows, (99, None, "p"), (98, "x", None)], "doc_id long, text string, lang string")
    field = word_languages.train(data)
    text = [(word("p"), "p") for _ in range(6)] + [(word("q"), "q") for _ in range(6)]
    mixed = spark.createDataFrame([(" ".join(w for w, _ in text) + " 12 !",), (None,), ("12 - 3",)], "text string")
    first = mixed.select(word_languages.word_languages(F.col("text"), field).alias("w")).collect()
    assert [(w.word, w.lang) for w in first[0].w] == text
    assert first[1].w == first[2].w == []
    whole = mixed.select(word_languages.document_language(F.col("text"), field).alias("d")).collect()
    assert whole[0].d.lang in "pq" and 0 <= whole[0].d.score <= 1
    assert [r.d.lang for r in whole[1:]] == ["und", "und"]
    nothing = word_languages.train(data.limit(0))
    assert {r.d.lang for r in mixed.select(word_languages.document_language(F.col("text"), nothing).alias("d")).collect()} == {"und"}


def test_long_runs_are_labelled_piece_by_piece():
    # Two invented scripts without spaces, between the same beginning and end.
    letters, draw = ("あいうえお", "かきくけこ"), random.Random(3)
    run = lambda which, n: "".join(draw.choice(letters[which]) for _ in range(n))
    field = word_languages.fit(pa.array([run(i % 2, 300) for i in range(60)]), ["ab"[i % 2] for i in range(60)])
    texts = pa.array([run(0, 30) + run(which, 400) + run(0, 30) for which in (0, 1)])
    words, found = word_languages.label_words(texts, field, word_languages.WordIds(lambda ws: [word_languages.features(w, field.lexicon) for w in ws]))
    assert max(map(len, words.distinct.to_pylist())) == word_languages.LONGEST and np.diff(words.starts).tolist() == [12, 12]
    middle = lambda text: set(found[12 * text + 1 : 12 * text + 10].argmax(axis=1).tolist())
    assert middle(0) == {0} and middle(1) == {1}


def test_language_of_held_out_documents(spark, sf001):
    from farestream.llm import queries

    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    found = queries.document_languages(spark, sf001).where("held_out").join(truth.where("lang is not null and length(text) > 40"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


@pytest.mark.parametrize("shard_rows", [60, 100_000])
def test_search_matches_all_scores(spark, shard_rows):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(700, 6)).round(1)
    vectors[100:400] = vectors[100]  # many equal vectors: ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [None] * 6), (1040, [float("nan")] * 6), (1060, [float("inf")] * 6), (1080, []), (1100, [1.0, 2.0])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest.top_k(data, shard_rows=shard_rows).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(vectors.astype(np.float32).astype(np.float64) * 64)
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:20]
        assert found.pop(q) == [(i, int(scores[i])) for i in best]
    assert not found


def test_equal_rows_are_one_query_and_other_vectors_of_an_id_their_own(spark):
    draw = np.random.default_rng(5)
    plain = [(i, [float(x) for x in v]) for i, v in enumerate(draw.integers(-9, 9, size=(60, 4)), 1)]
    other = (20, [1.0, -2.0, 3.0, 5.0])
    rows = [*plain, plain[19], plain[19], plain[6], other]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=5, shard_rows=20).where("query_id = 20").collect()

    def best(q: list[float]) -> list[tuple]:
        scores = sorted((-int(np.dot(q, v)) * 4096, i) for i, v in plain if i != 20)
        return [(n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]

    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == sorted(best(plain[19][1]) + best(other[1]))


def test_tree_boxes_hold_their_vectors():
    x = np.random.default_rng(2).normal(size=(1000, 5))
    tree = nearest.Tree(np.arange(1000), x, leaf_rows=50)
    for a, b, low, high in zip(tree.starts[:-1], tree.starts[1:], tree.low, tree.high):
        assert b - a <= 50
        assert np.array_equal(low, tree.x[a:b].min(0)) and np.array_equal(high, tree.x[a:b].max(0))
    assert sorted(tree.ids.tolist()) == list(range(1000)) and pa.array(tree.ids).null_count == 0
