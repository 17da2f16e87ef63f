"""Classifiers and the vector index. All texts, labels and vectors here are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm import toxicity
from runlens.llm.neighbours import nearest, pair_blocks
from runlens.llm.pages import extract_text, labelled_pages, leaf_blocks, train_labeller
from runlens.llm.toxicity import fit
from runlens.llm.urls import judge_urls, labelled_urls, train_urls


def test_url_rules_and_classifier(spark):
    urls = ["http://A.Example.NET/en/1?x", "http://b.net/de", "http://b.net", "https://www.casino-win.example.com/en/5", "https://quiet-garden.org/a", None, "nothing"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), train_urls(labelled_urls(spark))).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["example.net/en/", "net/", None, None, None, None, None]
    assert (rows[0].host, rows[0].path, rows[5].host, rows[6].path) == ("a.example.net", "/en/1", "", "")
    assert [rows[i].verdict for i in (0, 1, 3, 4)] == ["allow", "block", "block", "allow"]


def test_misspelt_words_share_their_score():
    rng = np.random.default_rng(2)
    plain = lambda: " ".join(rng.choice(["river", "table", "window", "yellow", "market", "garden", "paper"], 30))
    texts = [plain() for _ in range(120)] + [plain() + " awfulperson" for _ in range(120)]
    score = fit(texts, [0] * 120 + [1] * 120).scorer()
    clean, bad, misspelt, *odd = score([plain(), plain() + " awfulperson", plain() + " awfullperson", None, ""])
    assert clean < 0.5 < misspelt and bad > 0.5 and odd[0] == odd[1]
    assert fit(["x"], [0]).scorer()(["y"])[0] < 0.01


def test_training_sample_is_bounded(spark, monkeypatch):
    docs = [(i % 3 if i < 300 else i, f"text {i} " + ("awful" if i % 2 else "kind")) for i in range(600)] + [(601, None), (603, "x" * 5000), (None, "no id")]
    labels = [(i, i % 2) for i in range(610)] + [(None, 1), (4, 7), (1, 1)]
    used = []
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic, weights: used.extend(zip(texts, toxic)))
    docs, labels = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(labels, "doc_id int, toxic int")
    toxicity.train_toxicity(docs, labels, rows=400, sample_bytes=1500)
    assert len(set(used)) == len(used) and all(1400 < sum(len(t or "") for t, c in used if c == k) <= 1500 for k in (0, 1))
    assert not any(t and t.startswith("xx") for t, _ in used)
    used.clear()
    toxicity.train_toxicity(docs, labels, rows=10)
    assert [c for _, c in used].count(0) <= 10 >= [c for _, c in used].count(1)
    assert toxicity.train_toxicity(docs.limit(0), labels.limit(0)) is None and toxicity.score_toxicity(docs.limit(0), fit([], [])).count() == 0


def test_page_text_on_unseen_pages(spark):
    model, wrong, total = train_labeller(), 0, 0
    for html, labels in labelled_pages(100, seed=77):
        blocks = leaf_blocks(html)
        for block, label in zip(blocks, model.label(blocks)):
            votes = [v for t, v in labels.items() if t in block.text]
            wrong, total = wrong + (label != int(2 * sum(votes) > len(votes))), total + 1
    assert wrong <= 0.01 * total
    html = "<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n  <b>tw</b>o.<p>Three"
    rows = extract_text(spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id int, html string"), model).orderBy("page_id").collect()
    assert [(r.text, r.n_chars) for r in rows] == [("A & B One two. Three", 20), ("", 0), ("", 0)]


def _page_text(html):
    return " ".join(b.text for b in leaf_blocks(html))


@pytest.mark.parametrize("html, text", [
    ("<a title='Don't miss'>Read</a> it's here<p>More", "Read it's here More"),
    ("<p 5\" wide>One \"two\"<p>Three", "One \"two\" Three"),
    ("<p title = 'a > b' id=x'>One<p title=\"it's\">Two", "One Two"),
    ("<p title=\"open>One<p>Two", "One Two"),
])
def test_quotes_open_values_only(html, text):
    assert _page_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<p>A</p><svg class='icon'/><p>B</p>", "A B"),
    ("<p>A</p><svg class='icon'/><p>B</p><svg><title>no</title><path/></svg>C", "A B C"),
    ("<p>A</p><svg class='icon'><path><p>B</p>", "A B"),
    ("<div>A<svg><text>no</div>B<svg></svg>", "A B"),
    ("<p>A <svg><svg></svg><text>no</text></svg>B", "A B"),
    ("<div>A<video src=x>no</div><p>B</p><video>no</video>", "A B"),
    ("<div><span>A<audio><span>no</span>no</span> B</div>", "A B"),
    ("<p>A<canvas>no<p>B", "A B"),
    ("<div>A<canvas><script>'</div>'</script><p>no</p></canvas>B</div>", "AB"),
    ("<div>A<select><option>no<option>no</div>B", "A B"),
    ("<div>A<script src=x />no</div>no", "A"),
])
def test_hidden_elements_end(html, text):
    assert _page_text(html) == text


def test_neighbours_recall_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).round(3)
    vectors[100:160] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (None, [1.0] * 16), (0, vectors[0].tolist())]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        hits += len({v for v, _ in got[q].values()} & set(np.lexsort((np.arange(3000), distance))[:10].tolist()))
    assert hits >= 0.9 * 300 and len(got) == 30
    assert [got[100][k][0] for k in range(1, 11)] == [7, *range(101, 110)]
    few = nearest(spark.createDataFrame(rows[:4], "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert few.count() == 3 and nearest(few.select("vec_id", F.array("score").alias("embedding")).limit(0), F.lit(True)).count() == 0


def test_tasks_hold_few_pairs_of_blocks(spark):
    index, asked = spark.range(40).select(F.col("id").cast("int").alias("block")), spark.range(5).select(F.col("id").cast("int").alias("group"))
    pairs = pair_blocks(index, asked, 40, 5)
    held = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == pairs.distinct().count() == 200 and max(held) <= 8
