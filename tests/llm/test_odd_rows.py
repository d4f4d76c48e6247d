"""Test that every operator handles nulls, duplicates, empty tables and extra columns."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text
from tests.support.comparison import to_multiset
from tests.support.sessions import get_executed_plan, create_df
from vulnlake.llm.byte_pairs import encode_documents, read_ranks
from vulnlake.llm.decontamination import find_benchmark_leaks
from vulnlake.llm.license_scan import scan_licenses
from vulnlake.llm.line_dedup import drop_common_lines
from vulnlake.llm.pretokens import vocabulary_file
from vulnlake.llm.queries import SENTENCEPIECE_FILE, RANKS_FILE, TOKENIZER_FILE
from vulnlake.llm.secret_scan import scan_secrets
from vulnlake.llm.substring_dedup import remove_repeated_substrings
from vulnlake.llm.token_alignment import align_documents, count_links, score_links
from vulnlake.llm.token_counts import count_tokens
from vulnlake.llm.toxicity import score_toxicity, train_toxicity

ROWS = [
    (1, generate_text(1, 50)),
    (1, generate_text(1, 50)),
    (1, generate_text(2, 50)),
    (None, generate_text(3, 50)),
    (None, None),
    (2, None),
    (3, ""),
    (-(2**63), generate_text(4, 50)),
]
EXTRA_COLUMN_NAMES = (
    *(
        "document",
        "_document",
        "value",
        "_VALUE",
        "_route",
        "column_0",
        "line",
        "key",
        "start",
    ),
    *(
        "position",
        "copies",
        "count",
        "toxic",
        "terms",
        "item_id",
        "_kept_text",
        "a.b",
        "c`d",
    ),
)


def toxicity(docs):
    labels = create_df(
        docs.sparkSession, "doc_id long, toxic int", [(1, 1), (2, 0), (None, 1)]
    )
    return score_toxicity(docs, train_toxicity(docs, labels))


def leaks(docs):
    items = [(1, generate_text(3, 50)), (2, generate_text(2, 50))]
    benchmark = create_df(docs.sparkSession, "item_id long, text string", items)
    return find_benchmark_leaks(docs, benchmark, block_length=1)


def alignments(docs, **options):
    aligned = align_documents(
        docs, *map(vocabulary_file, (TOKENIZER_FILE, SENTENCEPIECE_FILE))
    )
    return score_links(aligned, count_links(aligned), **options)


OPERATORS = {
    "encode": lambda docs: encode_documents(
        docs, read_ranks(vocabulary_file(RANKS_FILE))
    ),
    "count": lambda docs: count_tokens(docs, vocabulary_file(TOKENIZER_FILE)),
    "toxicity": toxicity,
    "secrets": scan_secrets,
    "lines": drop_common_lines,
    "leaks": leaks,
    "licenses": scan_licenses,
    "substrings": remove_repeated_substrings,
    "alignments": alignments,
    "joined alignments": lambda docs: alignments(docs, max_broadcast_pairs=-1),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_preserves_rows_and_extra_columns(spark, operator):
    empty_result = operator(create_df(spark, "doc_id long, text string", []))
    assert empty_result.count() == 0
    added_columns = empty_result.columns[2:]

    extra_columns = [
        F.lit(name).alias(name)
        for name in (*EXTRA_COLUMN_NAMES, *map(str.upper, added_columns))
    ]
    result = operator(
        create_df(spark, "doc_id long, text string", ROWS).select("*", *extra_columns)
    ).toArrow()
    assert result.column_names == [
        "doc_id",
        "text",
        *EXTRA_COLUMN_NAMES,
        *added_columns,
    ]
    assert to_multiset(result.select(["doc_id", "text"])) == Counter(ROWS)
    assert to_multiset(result.select(EXTRA_COLUMN_NAMES)) == {
        EXTRA_COLUMN_NAMES: len(ROWS)
    }

    distinct_outputs = {
        (text or "", *values)
        for text, *values in to_multiset(result.select(["text", *added_columns]))
    }
    assert len(distinct_outputs) == len({text or "" for _, text in ROWS})


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_malformed_utf8_does_not_fail_job(spark, operator):
    # The bytes are deliberately invalid UTF-8.
    malformed_docs = create_df(
        spark, "doc_id long, text binary", [(1, b"caf\xe9 \xff\xfe " * 40)]
    )
    result = operator(malformed_docs.withColumn("text", F.col("text").cast("string")))
    assert result.select(F.xxhash64(*result.columns)).toArrow().num_rows == 1


@pytest.mark.parametrize("operator", [scan_secrets, drop_common_lines])
def test_sql_operators_use_no_python_udfs(spark, operator):
    plan = get_executed_plan(
        operator(create_df(spark, "doc_id long, text string", ROWS))
    )
    assert "Python" not in plan and "InArrow" not in plan


def test_filter_on_udf_output_evaluates_udf_once(spark):
    scored = toxicity(create_df(spark, "doc_id long, text string", ROWS))
    assert (
        get_executed_plan(scored.filter("toxicity < 0.5")).count("ArrowEvalPython") == 1
    )
