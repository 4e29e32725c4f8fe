"""Secret scans over a ledger of content-addressed blobs.

Every version of every file is a blob named by the SHA-256 of its content.  The
ledger remembers which blobs were scanned under which version of the rules, with
what was found.  A run scans only the pairs of blob and rule version that the
ledger lacks, however many paths or commits hold the blob, appends them, and joins
the findings back to all paths.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofeat.session import join_path
from aerofeat.sources import files

#: Kind, pattern, group whose length counts, and its least length.  A shorter match
#: is dropped, and the search goes on behind it.
RULES: tuple[tuple[str, str, int, int], ...] = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", 0, 1),
    ("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    ("bearer", r"\b(?:gh[opsu]_[A-Za-z0-9]+|xox[abprs]-[A-Za-z0-9-]+)", 0, 20),
)
#: The kinds that are counted one by one; the others only add spans.
BASE_KINDS = ("assign", "access", "hex")

FINDING = "array<struct<kind:string,start:int,end:int>>"
#: Runs of lower-case hexadecimal digits are everywhere in prose; only long ones matter.
_QUICK = {"hex": r"[0-9a-f]{24,}"}


def rule_version(rules=RULES) -> str:
    """A name for a set of rules that changes with any of them."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, compiled) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points, ordered by start, then rule."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(compiled):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), order, kind, match.end()))
    for start, _, kind, end in sorted(found):
        yield kind, start, end


def _scanned(rules):
    """Arrow batches (blob, content) to (blob, findings)."""
    def scan(batches):
        compiled = [(kind, re.compile(_QUICK.get(kind, pattern), re.ASCII), group, least)
                    for kind, pattern, group, least in rules]
        kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text.as_py() or "", compiled)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind_type)], ["blob", "findings"])
    return scan


def blob_name(content: str | Column) -> Column:
    """Address of a content; a null content has that of an empty one."""
    return F.sha2(F.coalesce(F.col(content) if isinstance(content, str) else content, F.lit("")), 256)


def scan_new_blobs(versions: DataFrame, ledger: str, key_col: str, content_col: str, rules=RULES) -> DataFrame:
    """Scan the blobs that the ledger lacks under these rules; return its findings.

    ``versions`` has a row for each stored version of a file; ``key_col`` tells rows
    of one blob apart, and of those the smallest key (null first) is scanned.  Each
    run appends one folder that counts once it is complete, so a run may fail or be
    repeated at any time.  The result has a row for each known blob: ``blob`` and
    ``findings``, an array of (kind, start, end) in code points.
    """
    spark = versions.sparkSession
    rows = versions.select(F.struct(F.col(key_col).alias("key")).alias("at"), F.col(content_col).alias("content"),
                           blob_name(content_col).alias("blob"))
    unseen = rows.groupBy("blob").agg(F.min("at").alias("at"))
    known = read_ledger(spark, ledger, rules)
    if known is not None:
        unseen = unseen.join(known, "blob", "left_anti")
    (rows.join(unseen, ["blob", "at"]).select("blob", "content")
     .mapInArrow(_scanned(rules), f"blob string, findings {FINDING}")
     .dropDuplicates(["blob"])  # a repeated row has equal key and content
     .write.parquet(join_path(ledger, rule_version(rules), uuid.uuid4().hex)))
    return read_ledger(spark, ledger, rules)


def read_ledger(spark: SparkSession, ledger: str, rules=RULES) -> DataFrame | None:
    """What the ledger holds for one version of the rules; None before its first run."""
    folder = join_path(ledger, rule_version(rules))
    runs = [join_path(folder, run) for run in files.list_dirs(spark, folder)
            if files.exists(spark, join_path(folder, run, "_SUCCESS"))]
    return spark.read.schema(f"blob string, findings {FINDING}").parquet(*runs) if runs else None


def with_findings(versions: DataFrame, ledger: str, key_col: str, content_col: str, rules=RULES) -> DataFrame:
    """Every row of ``versions`` with the ``findings`` of its content.

    All columns stay but an earlier ``findings``.  A content without secrets, an empty one and a null one have an
    empty array.
    """
    known = scan_new_blobs(versions, ledger, key_col, content_col, rules).where(F.size("findings") > 0)
    known = known.select(F.col("blob").alias("__blob"), F.col("findings"))
    found = versions.drop("findings").withColumn("__blob", blob_name(content_col)).join(known, "__blob", "left").drop("__blob")
    return found.withColumn("findings", F.coalesce("findings", F.array().cast(FINDING)))


def redacted(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with every found span replaced by ``mark``; overlapping spans get one."""
    start = F.struct(F.lit(0).alias("done"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state.done + 1, span.start - state.done)
        return F.struct(
            F.greatest(state.done, span.end).alias("done"),
            F.when(span.start >= state.done, F.concat(state.out, before, F.lit(mark))).otherwise(state.out).alias("out"))

    def rest(state: Column) -> Column:
        return F.concat(state.out, F.substring(text, state.done + 1, F.length(text)))

    return F.when(F.size(findings) == 0, text).otherwise(F.aggregate(findings, start, cut, rest))


def span_list(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")


def secret_digests(documents: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of secrets of each basic kind, their digest, and all spans."""
    slim = documents.select(id_col, blob_name(text_col).alias("__blob"))
    known = scan_new_blobs(documents, ledger, id_col, text_col).where(F.size("findings") > 0)
    found = slim.join(known.withColumnRenamed("blob", "__blob"), "__blob", "left")
    findings = F.coalesce("findings", F.array().cast(FINDING))
    base = F.filter(findings, lambda f: f.kind.isin(*BASE_KINDS))

    def number(kind: str) -> Column:
        return F.size(F.filter(findings, lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(id_col, *map(number, BASE_KINDS), F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(findings).alias("spans"))
