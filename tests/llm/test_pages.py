"""Main text, URL rules and vector search against labels and brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerofeat.llm import main_text, url_filter, vector_search
from aerofeat.llm.html_blocks import leaf_blocks
from aerofeat.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return main_text.train(list(labelled_pages(main_text.TRAINING_PAGES)))


def test_blocks_of_untidy_markup():
    page = "<title>t</title><p>a &amp;  b<br>c<p>d <b>e<script>var x='<p>'</script></p><!-- <p> --><ul><li>f<li>g</ul>h &lt"
    assert [b.text for b in leaf_blocks(page)] == ["a & b c", "d e", "f", "g", "h <"]


@pytest.mark.parametrize("start", ["<p>text", "text", "<span>text</span>", "<template><p>no</p></template><div>text"])
def test_a_head_without_end_hides_no_text(start):
    assert [b.text for b in leaf_blocks(f"<head><title>x</title>\n<meta name=a>{start}")] == ["text"]


def test_held_out_pages(model):
    wrong = total = 0
    for html, labels in labelled_pages(300, seed=99):
        found = model.decode([main_text.block_features(b) for b in leaf_blocks(html)])
        wrong += sum(a != b for a, b in zip(found, labels))
        total += len(labels)
    assert wrong / total < 0.01


def test_viterbi_finds_the_best_of_all_labellings(model):
    html, _ = next(iter(labelled_pages(1, seed=5)))
    blocks = [main_text.block_features(b) for b in leaf_blocks(html)][:9]
    scores = model.scores(blocks)

    def value(labels):
        return sum(s for s, y in zip(scores, labels) if y) + sum(model.change[a][b] for a, b in zip(labels, labels[1:]))

    every = [[n >> i & 1 for i in range(len(blocks))] for n in range(1 << len(blocks))]
    assert value(model.decode(blocks)) == pytest.approx(max(map(value, every)))


def test_pages_table(spark, model):
    body = "<nav><a>Home</a></nav><article><h1>Title</h1><p>Some text, and more.</p></article><footer>&copy; me</footer>"
    rows = [(1, body, "old"), (2, None, None), (3, "", None), (4, "<p>", None)]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"), model=model)
    assert sorted(out.collect()) == [(1, "Title\n\nSome text, and more.", 27), (2, "", 0), (3, "", 0), (4, "", 0)]


def test_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    urls = {"https://www.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
            "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
            "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
            "http://x.net/es/#a": ("x.net", "/es/", "net/es/", "block"), "http://x.net/es": ("x.net", "/es", None, "allow"),
            "http://example.com": ("example.com", "", None, "allow"), "no scheme.com/": ("", "", None, "allow"),
            None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, other string")
    out = url_filter.judge_urls(pages, rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in out} == urls
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20000).select(F.concat(F.lit("key"), "id").alias("key"))
    listed = universe.where(F.xxhash64("key") % 40 == 0)
    cascade = url_filter.FilterCascade(universe, listed)
    held = universe.where(cascade.holds(F.col("key")))
    assert len(cascade.levels) > 1
    assert held.count() == listed.count() == held.intersect(listed).count()


def test_nearest_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 16))
    vectors = centres[draw.integers(0, 30, 3000)] + 0.3 * draw.normal(size=(3000, 16))
    vectors[100:160] = vectors[100]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3050, [0.0] * 16), (3100, [float("nan")] * 16), (3150, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).toPandas()
    assert set(out.query_id) == set(range(0, 3000, 50))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, own in out.groupby("query_id"):
        near = np.round(unit @ unit[query], 12)
        near[query] = -2
        best = np.lexsort((np.arange(3000), -near))[:5]
        hits += len(set(best) & set(own.vec_id))
        assert list(own.sort_values("rank").score) == sorted(own.score, reverse=True)
    assert hits / len(out) >= 0.9
    assert list(out[out.query_id == 100].sort_values("rank").vec_id) == [101, 102, 103, 104, 105]
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_lonely_vectors_have_neighbours_too(spark):
    draw = np.random.default_rng(8)
    copies = np.repeat(draw.normal(size=(20, 16)), 150, 0)
    rows = np.vstack([copies, draw.normal(size=(40, 16))]).tolist()
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") >= 3000).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [5] * 40


def test_a_query_is_kept_once_however_many_leaves_it_visits(spark, monkeypatch):
    kept, save = {}, vector_search.saved
    monkeypatch.setattr(vector_search, "saved", lambda df, name: kept.setdefault(name, save(df, name)))
    rows = np.random.default_rng(4).normal(size=(1000, 16)).tolist()  # without clusters, many leaves are visited
    table = spark.createDataFrame([*enumerate(rows), (0, rows[1])], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    assert kept["visits"].count() == 21  # id 0 comes twice
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, k) for q in range(0, 1000, 50) for k in range(1, 6)]
    assert all(r.query_id != r.vec_id for r in found)


def test_blocks_are_searched_as_if_row_by_row(monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ENTRIES", 3000)  # a few queries at a time
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(90, 8)) * 10.0 ** draw.integers(-9, 9, (90, 1))
    vectors[20:50] = vectors[20]  # equal vectors
    ids = draw.integers(0, 60, 90)  # some ids come several times

    def table(part):
        return pa.table({"id": ids[part], "vector": vectors[part].tolist()})

    def one_by_one(query, part, k):
        x, y = vectors[part], vectors[query]
        score = (x * y).sum(1) / (np.sqrt((x * x).sum(1)) * np.sqrt((y * y).sum()))
        best = [i for i in np.lexsort((ids[part], -score)) if ids[part][i] != ids[query]][:k]
        return [(ids[query], ids[part][i], score[i]) for i in best]

    for part in (slice(0, 90), slice(0, 3), slice(20, 50)):
        found = vector_search._block_search(5)(table(slice(10, 60)), table(part)).to_pydict()
        assert [*zip(*found.values())] == [row for query in range(10, 60) for row in one_by_one(query, part, 5)]
    assert vector_search._block_search(5)(table(slice(0, 0)), table(slice(0, 90))).num_rows == 0
