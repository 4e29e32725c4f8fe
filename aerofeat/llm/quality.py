"""Quality rules: plain counts, and a likelihood ratio between trusted and raw text.

The trusted documents and the whole corpus each give a multinomial distribution over
n-grams of words and signs.  A document's score is the mean logarithm of the ratio
of the two over its n-grams: near 0 for text like the trusted one, far below for text of
a kind that trusted documents lack.  Every document meets the same fixed threshold.

All steps are built-in column functions.  The table of ratios has a row for every distinct
n-gram, so it grows with the corpus.  Its frequent n-grams, of which there can only be a
fixed number, are sent to every task; occurrences of the others are dealt out to meet theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofeat.llm.storage import saved

#: Space and the control characters 9 to 13 separate words.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: A run of letters and digits, or of signs.
TOKEN = r"[\p{L}\p{N}]++|[^\p{L}\p{N}\s]++"
#: An n-gram is frequent if it makes up one part in so many of all; there can be no more of them.
FREQUENT = 1 << 21
#: Ratios are whole numbers of this fraction, so that sums do not depend on their order.
FRACTION = 1e-6
#: Occurrences that a ratio needs to move away from 0.
PRIOR = 20.0
THRESHOLD = -0.35
#: Fewest words of a document, words in a window, and highest percentage of repeated words.
LEAST_WORDS, WINDOW, MOST_REPEATED = 20, 8, 30


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def rule_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with the counts that the plain rules use.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``; ``n_dup_lines``, lines
    with a word that equal an earlier line; ``n_repeat_words``, words inside windows of
    eight words that occur twice or more in the text.  All are 0 for a null text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Each step reads the columns of the one before, so nothing is computed for every element anew.
    step = documents.withColumns({"__words": _words(text), "__lines": lines, "n_symbols": F.length(
        F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")})
    step = step.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": F.transform("__words", lambda w: F.xxhash64(w))}).drop("__words", "__lines")
    # Hashes of one word become those of two and four words.
    for width in (1, 2):
        step = step.withColumn("__windows", _neighbours(F.col("__windows"), width, lambda a, b: F.xxhash64(a, b)))
    # Most texts repeat no four words in a row, so no window either; only the others go on.
    step = step.withColumn("__windows", F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"),
        _neighbours(F.col("__windows"), 4, lambda a, b: F.xxhash64(a, b))))
    step = step.withColumn("__sorted", F.sort_array(
        F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).drop("__windows")
    around = F.col("__sorted")
    twice = F.filter(around, lambda w, i: (w.h == F.get(around, i - 1).h) | (w.h == F.get(around, i + 1).h))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda w: w.i)),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda seen, i: F.struct(i.alias("last"), (seen.words + F.least(F.lit(WINDOW), i - seen.last)).alias("words")),
        lambda seen: seen.words)
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__sorted")


def _neighbours(values: Column, distance: int, join) -> Column:
    """``join`` of each element and the one ``distance`` places on."""
    n = F.greatest(F.size(values) - distance, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(distance + 1), n), join)


def _tokens(text_col: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(TOKEN), F.lit(0))


def _pair(a: Column, b: Column) -> Column:
    """The hash of two tokens in a row, from their own."""
    return a.bitwiseXOR(F.shiftleft(b, 1))


def n_grams(documents: DataFrame, column: str, text_col: str = "text") -> DataFrame:
    """``column`` and ``gram``, the hash of a token or of two in a row, for each in every text."""
    tokens = documents.select(column, _tokens(text_col).alias("tokens"))
    zipped = F.arrays_zip(F.col("tokens").alias("a"), F.slice("tokens", F.lit(2), F.greatest(F.size("tokens"), F.lit(1))).alias("b"))
    # Hashed after the explosion, where code is compiled.
    hashed = (tokens.select(column, F.explode(zipped).alias("near"))
              .select(column, F.xxhash64("near.a").alias("a"),
                      F.when(F.col("near.b").isNotNull(), F.xxhash64("near.b")).alias("b")))
    return (hashed.select(column, F.explode(F.array("a", _pair(F.col("a"), F.col("b")))).alias("gram"))
            .where("gram is not null"))


def n_gram_counts(documents: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Occurrences of each n-gram, in all documents and in trusted ones.

    ``trusted`` has the ids of trusted documents.
    """
    marked = documents.select(id_col, text_col).join(
        trusted.select(F.col(id_col), F.lit(1).alias("trusted")).distinct(), id_col, "left")
    return (n_grams(marked.withColumn("trusted", F.coalesce("trusted", F.lit(0))), "trusted", text_col)
            .groupBy("gram").agg(F.count(F.lit(1)).alias("raw"), F.sum("trusted").alias("good")))


def n_gram_ratios(counts: DataFrame) -> DataFrame:
    """``gram``, ``ratio`` and ``frequent``: the logarithm of trusted to raw frequency.

    An n-gram that occurs rarely stays near 0, and all have 0 if no document is trusted.
    """
    total = counts.agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).first()
    raw = total.raw or 1
    expected = F.col("raw") * F.lit((total.good or 0) / raw)
    ratio = F.log((F.col("good") + PRIOR) / (expected + PRIOR))
    return counts.select("gram", F.round(ratio / FRACTION).cast("int").alias("ratio"),
                         (F.col("raw") >= raw / FREQUENT).alias("frequent"))


def likelihood_ratios(documents: DataFrame, ratios: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``key`` and ``score``, the mean log-ratio over a text's n-grams; no row without any."""
    grams = n_grams(documents, key, text_col)
    frequent = F.broadcast(ratios.where("frequent").select("gram", "ratio"))
    near = grams.join(frequent, "gram", "left")
    far = grams.join(frequent, "gram", "left_anti").join(ratios.where("not frequent").select("gram", "ratio"), "gram")
    sums = [part.groupBy(key).agg(F.coalesce(F.sum("ratio"), F.lit(0)).alias("total"), n.alias("n"))
            for part, n in ((near, F.count(F.lit(1))), (far, F.lit(0).cast("long")))]
    return sums[0].unionByName(sums[1]).groupBy(key).agg((F.sum("total") * FRACTION / F.sum("n")).alias("score"))


def judge_quality(documents: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """Counts, ``base_failed``, ``score`` and ``kept`` for every document; other columns go.

    A document fails the plain rules with fewer than 20 words or with more than 30 % of its
    words in repeated windows.  It is kept if it passes them and its score reaches
    ``threshold``.  A null text counts as empty.
    """
    ratios = n_gram_ratios(saved(n_gram_counts(documents, trusted, id_col, text_col), "n-gram-counts"))
    # Rows with equal id and text share a key; that leaves their mean as it is.
    slim = documents.select(id_col, text_col, F.xxhash64(id_col, text_col).alias("__key"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = (rule_counts(slim, text_col).select(id_col, "__key", *counts)
              .join(likelihood_ratios(slim, ratios, "__key", text_col), "__key", "left")
              .withColumn("score", F.coalesce("score", F.lit(0.0))))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return scored.select(id_col, *counts, failed.alias("base_failed"),
                         (~failed & (F.col("score") >= threshold)).alias("kept"), "score")
