"""Convert raw documents to training token IDs: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory, which also
contains the ``labels`` and ``benchmark`` tables. Every stage except the last returns exactly the
``documents`` columns. See each stage's operator for how it handles edge-case rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.byte_pairs import encode_documents, read_ranks
from vulnlake.llm.decontamination import find_benchmark_leaks
from vulnlake.llm.documents import text_or_empty
from vulnlake.llm.line_dedup import drop_common_lines
from vulnlake.llm.pretokens import vocabulary_file
from vulnlake.llm.queries import (
    RANKS_FILE,
    TOXICITY_THRESHOLD,
    is_holdout,
    read_corpus_table,
)
from vulnlake.llm.simhash import drop_near_duplicates
from vulnlake.llm.toxicity import score_toxicity, train_toxicity
from vulnlake.session import materialize, release_materialized

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on non-holdout labels and drop the documents it flags."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_holdout())
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents. Other text, including nulls, is unchanged."""
    is_changed = F.col("n_dropped") > 0
    column_updates = {
        "text": F.when(is_changed, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(is_changed, F.length("kept_text")).otherwise(
            F.col("n_chars")
        ),
    }
    deduplicated = drop_common_lines(docs, min_documents=5, min_length=40)
    return deduplicated.withColumns(column_updates).select(DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a long excerpt of one."""
    scanned = find_benchmark_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return scanned.filter(F.size("leaks") == 0).select(DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and flag whether the encoding round-trips."""
    ranks = read_ranks(vocabulary_file(RANKS_FILE))
    return encode_documents(docs, ranks, ["token_ids", "decoded"]).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_common_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
