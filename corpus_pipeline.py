"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the stage before kept and returns them with the same
columns; the last returns their token ids.  ``run`` writes every stage's result, so a
failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofeat.llm import byte_bpe, jobs, mixing, near_duplicates, secret_ledger, toxicity
from aerofeat.llm.storage import new_folder, saved
from aerofeat.session import join_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose worst window is not toxic."""
    labels = spark.read.parquet(join_path(sf_dir, "labels.parquet"))
    return toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).where("not toxic").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by runs of five words: that with the smallest id.

    Rows are compared by a number of their own, as ids may be null or repeated.
    """
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    members = saved(groups.select(F.col("doc_id").alias("__row"), "component_id")
                    .join(rows.select("__row", "doc_id"), "__row"), "near-copies")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = members.groupBy("component_id").agg(first.alias("__row"))
    copies = members.join(kept, "__row", "left_anti").select("__row")
    return rows.join(copies, "__row", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    found = secret_ledger.with_findings(docs, new_folder(spark, "secret-ledger"), "doc_id", "text")
    text = secret_ledger.redacted(F.col("text"), F.col("findings"))
    clean = found.withColumn("text", text).withColumn(
        "n_chars", F.when(F.size("findings") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out by source until the target weights hold, in random order."""
    return mixing.mixed(docs, jobs.SOURCE_WEIGHTS).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return byte_bpe.encode_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken")).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
