"""Classifiers on held-out texts, token counts, page texts and nearest neighbours.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import html_text, nearest, quality, token_counts, toxicity
from eventflow.llm.labelled import in_fold
from eventflow.sources.tables import read_table


def texts(n: int, mark) -> list[tuple[str, int]]:
    rng = random.Random(n)
    made = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(rng.randint(5, 200))]
        made.append((" ".join(mark(words, rng) if i % 4 == 0 else words), int(i % 4 == 0)))
    return made


def with_insult(words, rng):
    words.insert(rng.randrange(len(words)), "zounderkite")
    return words


def test_one_insult_in_a_long_text_is_toxic():
    model = toxicity.fit(texts(400, with_insult))
    assert all((model.score(t) >= toxicity.THRESHOLD) == bool(y) for t, y in texts(101, with_insult))
    assert model.score("many clean words " * 50_000 + "zounderkite") >= toxicity.THRESHOLD
    assert 0 <= model.score(None) == model.score("") < toxicity.THRESHOLD


def test_shouted_texts_are_of_low_quality():
    shout = lambda words, rng: [w.upper() + "!!" for w in words]
    model = quality.fit([(t, 1 - y) for t, y in texts(400, shout)])
    right = [(model.score(t) >= 0.5) != bool(y) for t, y in texts(101, shout)]
    assert np.mean(right) > 0.95 and 0 <= model.score(None) <= 1


@pytest.mark.parametrize("model", [toxicity.fit([]), quality.fit([]), toxicity.fit([("a", 0)]), quality.fit([("a", 1)])])
def test_a_model_without_both_classes_still_scores(model):
    assert 0 <= model.score("a") <= 1


@pytest.mark.parametrize("job, label, folds", [(toxicity.score_documents, "toxic", (4, 2)), (quality.score_documents, "quality", (3, 1))])
def test_held_out_documents(spark, data_root, job, label, folds):
    data = os.path.join(data_root, "sf0.01")
    scored = {r.doc_id: r for r in job(spark, data).collect()}
    held = read_table(spark, data, "labels").where(in_fold(F.col("doc_id"), *folds)).collect()
    assert all(scored[r.doc_id].held_out for r in held)
    assert np.mean([scored[r.doc_id].predicted == r[label] for r in held]) > 0.9


@pytest.fixture(scope="module")
def known():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        return token_counts.WordTokens(token_counts._tokenizer(file.read()))


def test_prefix_counts_equal_encoding_each_prefix(known):
    encode = lambda t: len(known.tokenizer.encode(t, add_special_tokens=False))
    for text in ("It's  a\ttest, isn't it?", "", " ", "<|endoftext|> <|ENDOFTEXT|>x", "É é 漢字 ΣΑΣ", "word " * 3000):
        ends, counts = token_counts.prefix_counts(known, text)
        assert counts[-1] == encode(text)
        for at in range(0, len(ends), max(1, len(ends) // 7)):
            assert counts[at] == encode(text[:ends[at]])
        cut = token_counts.longest_prefix(ends, counts, 3)
        assert encode(text[:cut]) <= 3


def test_long_texts_are_cut_between_words():
    text = "ab cd\n" * 40
    assert " ".join(token_counts.pieces(text, 10)).split() == text.split()


@pytest.mark.parametrize("html, expected", [
    (None, ""), ("", ""), ("just text", "just text"), ("<script>x</script>", ""),
    ("<body><nav><a href=a>Home</a></nav><div class='ad'>Buy</div><article><h1>T &amp; U</h1><p>One <b>t</b>wo<br>three<p>Four.</article>"
     "<div id=comments><p>First!</p></div><footer>(c)</footer>", "T & U One two three Four."),
    ("<div><ul><li><a href=1>l1</a><li><a href=2>l2</a></ul></div><div><p>" + "word " * 40 + "</p><p>end.</p></div>",
     " ".join(["word"] * 40 + ["end."])),
])
def test_page_text(html, expected):
    assert html_text.main_text(html) == expected


@pytest.mark.parametrize("page", [
    "<i>" * 5_000 + "</section>" * 5_000, "<a " * 20_000, "<!--" * 20_000, "<b><div>" + "<i>" * 5_000 + "</b>" * 5_000,
    "<i>" * 5_000 + "<center>" * 5_000, "<div>" * 5_000 + "<header>" * 5_000, "<p>" * 20_000,
])
def test_broken_pages_take_no_longer_than_others(page):
    start = time.perf_counter()
    assert html_text.main_text("<p>Some words first.</p>" + page) == "Some words first."
    assert time.perf_counter() - start < 0.5


def paragraphs(*sizes: int) -> str:
    return "".join(f"<p>{'word ' * n}end.</p>" for n in sizes)


@pytest.mark.parametrize("sections", [
    [paragraphs(*[40] * 6), paragraphs(*[40] * 5)],
    ["<h1>Title</h1>", paragraphs(*[60] * 6), "<h2>Part</h2>" + paragraphs(20, 1, 30), paragraphs(2)],
    ["plain text " * 30 + "<div>" + paragraphs(30, 30) + "</div>", paragraphs(*[50] * 9)],
])
@pytest.mark.parametrize("page", ["<html><head><title>t</title></head><body>{}</body></html>", "{}"])
def test_all_sections_of_a_page_without_article(sections, page):
    body = "".join(f"<div>{s}</div>" for s in sections)
    links = "<div><ul>" + "<li><a href=x>Some other page.</a></li>" * 9 + "</ul></div>"
    expected = " ".join(re.sub("<[^>]*>", " ", body).split())
    assert html_text.main_text(page.format(body)) == expected
    assert html_text.main_text(page.format(links + body + links)) == expected


@pytest.mark.parametrize("page", [
    "<div class='site has-sidebar'><article>{}</article><div class=sidebar><p>Other things to read here.</p></div></div>",
    "<article><div class='content-sidebar-wrap'>{}</div></article>",
    "<div id=page class=has-comments><div>{}</div><div id=comments><p>I liked it.</p></div></div>",
    "<main>{}</main><div class=comments><article><p>I liked it.</p></article></div>",
    "<h1 class=banner>Title</h1><div class=widget><span class=social>{}</span></div>",
])
def test_layout_named_after_furniture_keeps_its_article(page):
    text = paragraphs(30, 40, 20)
    assert html_text.main_text(page.format(text)) == " ".join(re.sub("<[^>]*>", " ", text).split())


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16))
    vectors[7] = vectors[8] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None), (650, [0.0] * 16), (700, [float("nan")] * 16), (750, [None] * 16), (5, vectors[5].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = {q: np.argsort(-np.where(np.arange(600) == q, -2, unit @ unit[q]), kind="stable")[:5].tolist() for q in range(0, 600, 50)}
    assert got.keys() == expected.keys() and got[0][:2] == [7, 8]
    assert np.mean([len({*got[q]} & {*expected[q]}) / 5 for q in got]) >= 0.9
    few = df.where("vec_id < 3")
    assert nearest.nearest(few, few.where("vec_id = 0")).count() == 2


def test_copies_of_the_queries_are_not_broadcast(spark):
    df = spark.range(60).selectExpr("id as vec_id", "array(id + 1.0D, 1.0D) as embedding")
    plan = nearest.nearest(df, df.where("vec_id % 20 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
