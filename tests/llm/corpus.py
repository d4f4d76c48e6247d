"""Helpers for building small test corpora. All texts in this module are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.sessions import create_df
from vulnlake.sql_definitions import build_sql_statement

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c \n\n",
    "one",
    "Two  WORDS ",
    "it's   they'll \n\n 'RE 12345 6.78%!!",
    "Ünï çödé İß ΑΣ 中文字 😀👩‍👩‍👧 á  nbsp sep \u0085 \x1c\x1f \x00nul �",
    "՘ \U00010940\U00011de0 letters and digits of a recent Unicode version",
    "a<|endoftext|>b <|endoftext|><|endoftext|> <|endoftext",
    "x" * 3000,
    "=" * 700 + " " * 300 + "-" * 500,
)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts, with sequential IDs starting at 0."""
    return create_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).repartition(3)


def sort_by_doc_id(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by ``doc_id``."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def generate_text(seed: int, length: int, vocabulary: int = 5000) -> str:
    """Generate a deterministic text of ``length`` synthetic words."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=length)
    digit_map = str.maketrans("0123456789", "ghijklmnop")
    return " ".join(
        sha256(str(word_id))[: 3 + word_id % 6].translate(digit_map)
        for word_id in word_ids
    )


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def stored(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query on the sample documents in DuckDB."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.sql(build_sql_statement(query_name)).to_arrow_table()
