"""Near-duplicate documents: MinHash buckets, star-shaped candidates, exact confirmation.

1. Every whole text becomes a set of word shingles and a banded one-permutation
   signature.  Documents with equal sets are one class from here on.
2. In each bucket, every class is a candidate partner of one centre only, so a bucket of
   n classes gives n - 1 candidates, not all pairs.
3. Candidates are confirmed on their full sets.
4. A star misses a link when its centre is unlike one of two members that are alike.
   The members of every such star are therefore joined once more, exactly: two sets that
   are similar enough must differ from the centre in the same way.  Only pairs that are
   not yet linked through others are formed.
5. Links make components; each is named after its smallest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofeat.llm.components import connected_components
from aerofeat.llm.shingles import BandedSignature, scrambled, shingle_sets
from aerofeat.llm.storage import saved

#: With these, a pair at a similarity of 0.8 shares no bucket once in 25 million cases.
BANDS, ROWS = 56, 6
#: Candidates of one star centre that are confirmed together.
_STAR_PART = 2_000


def sets_by_parts(batch: pa.RecordBatch, words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The ids and shingle sets of a batch of ids and texts, a thousand rows at a time to save memory."""
    for lo in range(0, batch.num_rows, 1000):
        ids, texts = batch.slice(lo, 1000).columns
        yield ids, list(shingle_sets(texts.to_pylist(), words))


def signatures(documents: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per document: size of its shingle set, a 128-bit digest of the set, its buckets.

    An empty set has size 0 and no buckets.
    """
    def signed(batches):
        signature = BandedSignature(BANDS, ROWS)
        for batch in batches:
            for ids, part in sets_by_parts(batch, words):
                sizes = np.fromiter(map(len, part), np.int64, len(part))
                keys = np.zeros((len(part), BANDS), np.uint64)
                if sizes.any():
                    keys[sizes > 0] = signature.keys([s for s in part if len(s)])
                digests = [np.array([f(s).sum(dtype=np.uint64) for s in part], np.uint64).view(np.int64)
                           for f in (scrambled, lambda s: scrambled(~s))]
                ends = np.cumsum(np.r_[0, np.where(sizes > 0, BANDS, 0)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes), *map(pa.array, digests),
                     pa.ListArray.from_arrays(ends, keys[sizes > 0].ravel().view(np.int64))],
                    ["id", "n", "digest1", "digest2", "buckets"])

    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        signed, "id long, n long, digest1 long, digest2 long, buckets array<long>")


def _full_sets(documents: DataFrame, id_col: str, text_col: str, words: int, wanted: DataFrame) -> DataFrame:
    """The whole shingle sets of the wanted documents: ``id`` and ``shingles``."""
    def shingled(batches):
        for batch in batches:
            for ids, part in sets_by_parts(batch, words):
                ends = np.cumsum([0, *map(len, part)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.ListArray.from_arrays(ends, np.concatenate(part).view(np.int64))],
                    ["id", "shingles"])

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return (texts.join(wanted, "id", "left_semi").mapInArrow(shingled, "id long, shingles array<long>")
            .dropDuplicates(["id"]))


def _alike(common: Column, n1: Column, n2: Column, percent: int) -> Column:
    return 100 * common >= percent * (n1 + n2 - common)


def _side_by_side(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with their full sets ``set_a`` and ``set_b``.

    A ``b`` with very many partners is handed out in parts, so no task gets them all.
    """
    parts = saved(pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / _STAR_PART).alias("parts")), "star-parts")
    dealt = pairs.join(parts, "b").withColumn("part", F.pmod(F.xxhash64("a"), F.col("parts"))).drop("parts")
    centres = (parts.join(sets.withColumnRenamed("id", "b"), "b")
               .select("b", F.col("shingles").alias("set_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    return (dealt.join(centres, ["b", "part"]).drop("part")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with ``linked``: whether their full sets are similar enough."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    return _side_by_side(pairs, sets).select(
        "a", "b", _alike(common, F.size("set_a"), F.size("set_b"), percent).alias("linked"))


def _missed_by_stars(tested: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that a failed candidate may have hidden, by what sets each from its centre.

    Let D be the shingles that only one of a member and its centre has, d their number and n
    the member's shingles.  Two members x and y differ in dx + dy - 2 * common shingles, with
    ``common`` counted in their D.  They are alike if that is at most (nx + ny) * few / most,
    where few = 100 - percent and most = 100 + percent.  Copies of one template each differ
    from it in their own way, so they have little in common there and hardly ever meet.

    One of two members with different roots is outside, that is, unlike the centre.  This gives
    the least ``common`` that each needs, so they must share one of the rarest shingles of
    their D.  From the first one that they share, each must also have enough left.
    """
    few, most = 100 - percent, 100 + percent

    def rooted(frame: DataFrame, end: str) -> DataFrame:
        named = roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        return frame.join(named, end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))

    stars = saved(rooted(rooted(tested.select("a", "b"), "a"), "b")
                  .select("a", "b", F.col("root_a").alias("root"), (F.col("root_a") != F.col("root_b")).alias("outside")), "stars-by-root")
    torn = stars.join(stars.where("outside").select("b").distinct(), "b", "left_semi")
    apart = F.concat(F.array_except("set_a", "set_b"), F.array_except("set_b", "set_a"))
    members = saved(_side_by_side(torn, sets).select(
        "a", "b", "root", "outside", F.size("set_a").alias("n"), F.size("set_b").alias("n_b"), apart.alias("apart")), "differences")
    words = members.select("a", "b", "outside", F.explode("apart").alias("shingle"))
    # A shingle that only one member has, or none outside, brings no pair together.
    shared = (words.groupBy("b", "shingle").agg(F.count(F.lit(1)).alias("owners"), F.max("outside").alias("met"))
              .where("owners > 1 and met").drop("met"))
    ranked = (words.join(shared, ["b", "shingle"]).groupBy("a", "b")
              .agg(F.sort_array(F.collect_list(F.struct("owners", "shingle"))).alias("shared")))
    own = (members.withColumn("d", F.size("apart")).drop("apart").join(ranked, ["a", "b"])
           .withColumn("left", F.size("shared"))
           .withColumn("as_outside", F.expr(f"if(outside, left + 1 - greatest(1, ceil(({most} * d - {few} * (n + n_b)) / 200)), 0)"))
           .withColumn("as_any", F.expr(f"left + 1 - greatest(1, floor(({most} * d + {few} * (n_b - n)) / {2 * most}) + 1)"))
           .withColumn("rarest", F.greatest("as_outside", "as_any").cast("int")).where("rarest > 0"))
    heads = saved(own.select("a", "b", "root", "n", "d", "left", "as_outside", "as_any",
                             F.posexplode(F.slice("shared", F.lit(1), F.col("rarest"))).alias("at", "head"))
                  .select("a", "b", "root", F.expr(f"{most} * d - {few} * n").alias("excess"), (F.col("left") - F.col("at")).alias("left"),
                          (F.col("at") < F.col("as_outside")).alias("as_outside"), (F.col("at") < F.col("as_any")).alias("as_any"),
                          F.col("head.shingle").alias("shingle")), "rarest-shingles")
    left, right = heads.where("as_outside").alias("l"), heads.where("as_any").alias("r")
    return (left.join(right, F.expr(f"""l.b = r.b and l.shingle = r.shingle and l.root != r.root
                and {2 * most} * least(l.left, r.left) >= l.excess + r.excess"""))
            .select(F.greatest("l.a", "r.a").alias("a"), F.least("l.a", "r.a").alias("b")).distinct())


def _candidates(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of each class and the centre ``b`` of a bucket (``id``, ``bucket``) that it is in.

    The centre is the class that meets most others in all its buckets: of many copies of one
    text, that is one with few changes, which most of the others are like.
    """
    crowds = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    crowded = saved(buckets.join(crowds, "bucket"), "crowded-buckets")
    met = crowded.groupBy("id").agg(F.sum("crowd").alias("met"))
    centres = (crowded.join(met, "id").groupBy("bucket")
               .agg(F.max(F.struct("met", (-F.col("id")).alias("id"))).alias("most")).select("bucket", (-F.col("most.id")).alias("b")))
    return crowded.join(centres, "bucket").where("id != b").select(F.col("id").alias("a"), "b").distinct()


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under links of a Jaccard similarity of ``percent`` % or more.

    Returns a row for each row of ``documents``: ``id_col`` (long), ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included) and ``kept``,
    true for that smallest one.  A text without words, or null, is linked with nothing.  A
    row without an id is linked with nothing, has no component and is kept.  Rows with
    equal ids count as one document.
    """
    signed = saved(signatures(documents, id_col, text_col, words), "signatures")
    present = signed.where("n > 0 and id is not null")
    classes = saved(present.groupBy("n", "digest1", "digest2")
                    .agg(F.min("id").alias("first_id"), F.first("buckets").alias("buckets")), "classes")
    buckets = classes.select(F.col("first_id").alias("id"), F.explode("buckets").alias("bucket"))
    candidates = saved(_candidates(buckets), "candidates")
    # Written first, so that the planner knows its size and need not shuffle all texts to join it.
    ends = saved(candidates.select(F.col("a").alias("id")).union(candidates.select("b")).distinct(), "candidate-ids")
    sets = saved(_full_sets(documents, id_col, text_col, words, ends).withColumn("n", F.size("shingles")), "sets")
    tested = saved(_confirmed(candidates, sets, percent), "tested")
    links = tested.where("linked").select("a", "b")
    roots = connected_components(links)
    missed = saved(_missed_by_stars(tested, roots, sets, percent), "missed")
    more = saved(_confirmed(missed, sets, percent).where("linked").select("a", "b"), "late-links")
    if not more.isEmpty():
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    named = (classes.join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("n", "digest1", "digest2", F.coalesce("root", "first_id").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (signed.drop("buckets").join(named, ["n", "digest1", "digest2"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
