"""The operators applied to the tables of an input folder.

Every function takes the session and the folder, reads whole tables and returns the full
result.  Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofeat.llm import byte_bpe, main_text, mixing, near_duplicates, packing, quality, secret_ledger, token_files, toxicity, url_filter, vector_search, whitening
from aerofeat.llm.storage import new_folder
from aerofeat.session import join_path

#: Target weights of the mixed corpus; sources that are not listed weigh 1.
SOURCE_WEIGHTS = {"src0": 2.0, "src1": 3.0, "src2": 0.5}
END_OF_DOCUMENT = 2
#: Ends each document in packed sequences.
END_OF_PIECE = 0
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page, without everything around it."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as flat token files, and report each one from the files."""
    folder = token_files.write_token_files(
        _table(spark, data_dir, "documents"), new_folder(spark, "token-files"),
        tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_files.read_token_digests(spark, folder)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a network trained on labelled ones."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    network = toxicity.fit(documents, _table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(documents, network).select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by pairs of words."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), words=2)


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to target weights by source, in random order."""
    return mixing.mixed(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules for every document; documents labelled as good are the trusted ones."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return quality.judge_quality(_table(spark, data_dir, "documents"), trusted)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by merge ranks and decoded again, as digests."""
    return byte_bpe.encoding_digests(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, each distinct text scanned once."""
    return secret_ledger.secret_digests(_table(spark, data_dir, "documents"), new_folder(spark, "secret-ledger"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by rules on its URL."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitening.component_rows(_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences with documents like them."""
    path = tokenizer_file("byte_bpe_50k.json")
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), path, END_OF_PIECE)
    return packing.piece_digests(packed, packing.token_type(packing.tokenizer_encoder(path)[1], END_OF_PIECE))
