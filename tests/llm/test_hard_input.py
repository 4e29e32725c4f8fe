"""Malformed and very long input, and the whole pipeline on odd rows."""

import random
import re
import time

import pytest

import corpus_pipeline
from aerofeat.llm import toxicity
from aerofeat.llm.html_blocks import leaf_blocks
from aerofeat.llm.secret_ledger import RULES, find_secrets

MALFORMED = {
    "tags without an end": "<a" * 300_000, "links that stay open": "<a href=x " * 60_000, "open elements": "<div>text" * 60_000,
    "named elements": "".join(f"<div class=c{i % 50}>t" for i in range(30_000)),
    "ends without a start": "<div>" * 40_000 + "</b>" * 40_000, "stray quotes": "<a \"'>" * 80_000, "comments": "<!-- " * 100_000}


@pytest.mark.parametrize("name", MALFORMED)
def test_parsing_takes_time_in_proportion_to_the_length(name):
    start = time.process_time()
    leaf_blocks(MALFORMED[name])
    assert time.process_time() - start < 10


def test_text_behind_the_last_tag_stays():
    assert [b.text for b in leaf_blocks("<p>one <b>two</b> 3 < 4 <i")] == ["one two 3 < 4 <i"]
    assert [b.text for b in leaf_blocks("<p>one <!-- hidden")] == ["one"]


def test_secret_rules_take_time_in_proportion_to_the_length():
    compiled = [(kind, re.compile(pattern, re.ASCII), group, least) for kind, pattern, group, least in RULES]
    start = time.process_time()
    assert not list(find_secrets("eyJ" * 300_000, compiled))
    assert time.process_time() - start < 10


def test_a_first_word_scores_like_any_other():
    """Made-up insults in made-up prose."""
    draw = random.Random(5)

    def text(bad):
        words = [f"w{draw.randrange(5000)}" for _ in range(60)]
        return " ".join([*words, *(["grumpfool"] if bad else []), *words[:5]])

    labels = [i % 3 == 0 for i in range(300)]
    scorer = toxicity.WindowScorer(toxicity.train([text(bad) for bad in labels], list(map(int, labels))))
    scores = scorer.documents(["grumpfool", " grumpfool", "", " \n", "grumpfool w1 w2", "w1 w2"])
    assert scores[0] == scores[1] and scores[2] == scores[3] == 0 and scores[4] > scores[5]


def test_pipeline_on_odd_rows_and_on_an_empty_table(spark, scratch):
    draw = random.Random(8)
    texts = [None, "", " \n", "one", "one"] + [" ".join(f"w{draw.randrange(900)}" for _ in range(80)) for _ in range(60)]
    texts += texts[10:30]
    rows = [(i if i % 13 else None, text, "en", "s", len(text or "")) for i, text in enumerate(texts)] + [(5, "one", "en", None, 3)] * 2
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    documents = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(i, i % 2, i % 7 // 6) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    documents.write.parquet(scratch + "/documents.parquet")
    out = corpus_pipeline.run(spark, scratch).collect()
    assert out and {"doc_id", "token_ids"} <= set(out[0].asDict())
    documents.limit(0).write.parquet(scratch + "/none/documents.parquet")
    spark.read.parquet(scratch + "/labels.parquet").limit(0).write.parquet(scratch + "/none/labels.parquet")
    assert corpus_pipeline.run(spark, scratch + "/none").count() == 0
