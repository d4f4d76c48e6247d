"""Deduplicate boilerplate lines, such as menus and footers, across documents in plain Spark SQL."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.documents import (
    evaluate_once,
    document_key,
    text_or_empty,
    join_document_results,
)
from vulnlake.operators.joins import skew_join
from vulnlake.session import materialize, release_materialized, transient_shuffles


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, the text with common lines removed.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key
    has at least ``min_length`` code points and occurs in at least ``min_documents`` documents, its
    lines are removed from all of them except the one with the largest ``doc_id``.

    A null or empty text counts as one empty line, and a text with every line removed becomes empty.
    Rows with the same ``doc_id`` count as one document; null is a single ID that sorts first. Keys
    are compared by a 128-bit hash. See :mod:`vulnlake.llm.documents` for the other rules.
    """
    with transient_shuffles(docs.sparkSession):
        line_hashes = materialize(_hash_lines(docs, min_length))
        dropped = materialize(_find_positions_to_drop(line_hashes, min_documents))
    release_materialized(line_hashes)
    return join_document_results(docs, dropped, _rebuild_text)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``document``, ``position`` and both hash halves for keys meeting ``min_length``."""
    line = F.col("line")
    # lower() is much faster than translate(), and equivalent for ASCII-only lines.
    key = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        docs.select(document_key(), "text")
        .select("document", F.posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", F.btrim(line, F.lit(string.whitespace)))
        .filter(F.length(line) >= min_length)
        .select("document", "position", key.alias("key"))
        .withColumns({"high": F.xxhash64("key"), "low": F.xxhash64(F.lit(1), "key")})
        .drop("key")
    )


def _find_positions_to_drop(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return each affected ``document`` with the line positions to drop in ``value``."""
    common_lines = (
        line_hashes.select("high", "low", "document.doc_id")
        .distinct()
        .groupBy("high", "low")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    return (
        skew_join(line_hashes, common_lines, ["high", "low"])
        .filter(~F.col("document.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("document")
        .agg(F.collect_set("position").alias("value"))
    )


def _rebuild_text(dropped: Column) -> Column:
    def build_result(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped
        )
        kept_text = F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(dropped.isNull(), text_or_empty())
            .otherwise(kept_text)
            .alias("kept_text"),
        )

    return evaluate_once(_split_lines(), build_result)
