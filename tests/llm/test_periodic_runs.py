"""Runs of repeated words against a search of every period at every place."""

import random
import re

import numpy as np
import pytest

from aerofeat.llm.periodic_runs import find_periodic_runs, run_digests
from aerofeat.llm.word_grammar import find_runs


def plain_runs(words):
    n, out = len(words), []
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            smallest = not any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if i > start and length >= max(6, 4 * period) and smallest:
                out.append((start, length, period))
            i += i == start
    return sorted(out, key=lambda run: (run[0], run[2]))


def looping(draw, n, distinct):
    """Random words with up to two stretches that repeat themselves."""
    words = [draw.randrange(distinct) for _ in range(n)]
    for _ in range(draw.randrange(3) if n else 0):
        first = draw.randrange(n)
        period, last = 1 + draw.randrange(max(1, (n - first) // 3)), draw.randrange(first, n + 1)
        words[first:last] = [words[first + i % period] for i in range(last - first)]
    return words


@pytest.mark.parametrize("distinct", [1, 2, 3, 30])
def test_runs_equal_those_of_trying_every_period(distinct):
    draw = random.Random(distinct)
    for _ in range(400):
        words = looping(draw, draw.randrange(90), distinct)
        assert list(zip(*(column.tolist() for column in find_runs(np.array(words, np.int64))))) == plain_runs(words)


def test_long_loops_are_found_whole():
    words = np.random.default_rng(1).permutation(3000)
    assert [x.tolist() for x in find_runs(np.tile(words, 50))] == [[0], [150_000], [3000]]
    assert [x.tolist() for x in find_runs(np.zeros(50_000, np.int64))] == [[0], [50_000], [1]]


def test_documents_with_odd_rows(spark):
    draw = random.Random(5)
    texts = [None, "", " \t\n", "one", "la " * 6, "la " * 5, "x\n" + "a b\t" * 9 + " end", "a\x1cb " * 7, "é日 " * 8]
    texts += [" ".join(f"w{w}" for w in looping(draw, 200, 40)) for _ in range(60)]
    rows = [(i, text, "earlier", 7) for i, text in enumerate(texts)] + [(None, "la " * 8, "earlier", 7)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n int").repartition(3)
    found = find_periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "n", "n_words", "runs", "collapsed"]
    for row in found.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert find_periodic_runs(docs.limit(0)).count() == 0


def test_the_longest_run_stands_for_a_document(spark):
    text = "a a a a a a x b b b b b b y c d c d c d c"
    docs = spark.createDataFrame([(1, text), (2, "no runs here")], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_digests(find_periodic_runs(docs)).collect()}
    assert tuple(rows[1])[:6] == (1, 2, 0, 6, 1, 6000)
    assert tuple(rows[2])[:6] == (2, 0, None, None, None, None)
