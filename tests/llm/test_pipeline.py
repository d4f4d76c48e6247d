"""Test that each pipeline stage removes exactly the content it targets."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tests.llm.corpus import generate_text
from tests.support.comparison import records
from vulnlake.session import materialize

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    | {
        name: pa.int64()
        for name in ("n_chars", "toxicity", "leaks", "document", "token_ids")
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def write_corpus(data_dir, texts, toxic_ids, items):
    docs = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in texts
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)} for doc_id, _ in texts
    ]
    benchmark = [
        {"item_id": item_id, "text": text} for item_id, text in enumerate(items)
    ]
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABEL_SCHEMA), data_dir / "labels.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(benchmark, BENCHMARK_SCHEMA),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_text(1001, 12)
    item = generate_text(1002, 40)
    long_text = generate_text(1003, 30_000)
    toxic_ids = range(100, 140)
    texts = [
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(100)),
        # "grobble" is a made-up word that stands in for a toxic term.
        *((doc_id, f"{generate_text(doc_id, 40)} grobble") for doc_id in toxic_ids),
        *(
            (doc_id, f"{generate_text(doc_id, 40)}\n{footer}")
            for doc_id in range(200, 205)
        ),
        *[
            (300, long_text),
            (300, long_text),
            (301, f"{long_text} more"),
            (302, long_text.upper()),
        ],
        (400, f"{generate_text(400, 40)} {item}"),
        *[(500, None), (501, ""), (None, generate_text(502, 40))],
    ]
    data_dir = write_corpus(tmp_path, texts, toxic_ids, [item])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = {doc_id for doc_id, _ in texts}
    removed_per_stage = []
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == DOCUMENT_COLUMNS
        rows_by_id = {row["doc_id"]: row for row in records(docs)}
        removed_per_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids = set(rows_by_id)
    assert removed_per_stage == [set(toxic_ids), set(), {301, 302, 501}, {400}]
    assert [footer in rows_by_id[doc_id]["text"] for doc_id in range(200, 205)] == [
        False
    ] * 4 + [True]
    assert (
        rows_by_id[200]["n_chars"] == len(generate_text(200, 40))
        and rows_by_id[500]["text"] is None
    )

    encoded = records(run(spark, data_dir))
    assert (
        len(encoded) == len(remaining_ids)
        and {row["doc_id"] for row in encoded} == remaining_ids
    )
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in encoded
    )


def test_empty_tables(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, [], [], [])).count() == 0
