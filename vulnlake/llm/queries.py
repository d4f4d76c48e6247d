"""Queries that run each corpus operator on a full table and summarize the results.

The data directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages``
and ``embeddings``. Texts and token lists are reported as SHA-256 digests; the underlying operators
return them in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.byte_pairs import encode_documents, read_ranks
from vulnlake.llm.decontamination import find_benchmark_leaks
from vulnlake.llm.license_scan import scan_licenses
from vulnlake.llm.license_templates import FAMILY_NAME_TEMPLATES, NOTICE_TEMPLATES
from vulnlake.llm.line_dedup import drop_common_lines
from vulnlake.llm.neighbours import build_index, nearest_neighbours
from vulnlake.llm.pretokens import vocabulary_file
from vulnlake.llm.secret_scan import SECRET_RULES, scan_secrets
from vulnlake.llm.simhash import cluster_near_duplicates
from vulnlake.llm.substring_dedup import remove_repeated_substrings
from vulnlake.llm.token_alignment import (
    COUNT_COLUMNS,
    align_documents,
    count_links,
    score_links,
)
from vulnlake.llm.token_counts import count_tokens
from vulnlake.llm.toxicity import score_toxicity, train_toxicity
from vulnlake.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rules_df
from vulnlake.session import materialize

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.5

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_holdout() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each ``vec_id`` divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def encoding_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    ranks = read_ranks(vocabulary_file(RANKS_FILE, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir)
    return encode_documents(docs, ranks, ["packed_ids", "decoded"]).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the non-holdout labels."""
    docs = read_corpus_table(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout())
    return score_toxicity(docs, train_toxicity(docs, train_labels)).select(
        "doc_id",
        is_holdout().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's suspected secrets as ``kind:start:end``, with per-rule counts."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    rule_kinds = [rule.kind for rule in SECRET_RULES]
    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    tokenizer_file = vocabulary_file(TOKENIZER_FILE, tokenizer_dir)
    return count_tokens(read_corpus_table(spark, data_dir), tokenizer_file).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum ID in its near-duplicate cluster."""
    docs = read_corpus_table(spark, data_dir)
    clusters = cluster_near_duplicates(docs, shingle_words=4, max_distance=4)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines of 40+ characters shared by 5+ documents and return per-document statistics."""
    docs = read_corpus_table(spark, data_dir)
    return drop_common_lines(docs, min_documents=5, min_length=40).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing each leak as ``item:extent:edits``."""

    def format_leak(leak: Column) -> Column:
        extent = F.when(leak["is_whole"], "whole").otherwise("excerpt")
        return F.format_string("%s:%s:%s", leak["item_id"], extent, leak["edits"])

    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_leaks(
        read_corpus_table(spark, data_dir), benchmark_df
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_leaks"),
        F.array_join(F.transform("leaks", format_leak), ",").alias("leaks"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license family mentions, license labels and best match score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("licenses")
    family_matches = F.filter(
        matches, lambda match: match["template"] < len(FAMILY_NAME_TEMPLATES)
    )
    return scan_licenses(
        read_corpus_table(spark, data_dir), (*FAMILY_NAME_TEMPLATES, *NOTICE_TEMPLATES)
    ).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word sequences repeated in the corpus and return per-document statistics."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir), window=35
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to similarity to rule-matched pages."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, create_rules_df(spark, URL_RULES)).drop("url")


def tokenizer_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' output for each document and score the links by corpus frequency."""
    docs = read_corpus_table(spark, data_dir)
    tokenizer_files = (
        vocabulary_file(name, tokenizer_dir)
        for name in (TOKENIZER_FILE, SENTENCEPIECE_FILE)
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("notation", 256)).otherwise("")
    aligned_df = align_documents(
        docs, *tokenizer_files, forms=[*COUNT_COLUMNS, "notation", "links"]
    )
    materialized_df = materialize(
        aligned_df.select(
            "doc_id", *COUNT_COLUMNS, "links", digest.alias("groups_sha256")
        )
    )
    scored_df = score_links(materialized_df, count_links(materialized_df))
    return scored_df.select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )
