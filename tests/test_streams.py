"""Streams give the same final table whatever the order, the batches and the stops."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import rows
from tests.support.comparison import assert_same_rows, to_multiset, run_reference_sql
from vulnlake.sources.silver import append_silver
from vulnlake.sources.stores import AppendTable
from vulnlake.sources.tables import read_table
from vulnlake.streaming import edges, exposure
from vulnlake.streaming.runner import Pace

STREAMED_TABLES = {
    exposure.stream_findings: "dependency_relations",
    exposure.stream_advisory_alerts: "advisory_pages",
    edges.stream_edge_lifetimes: "dependency_relations",
    edges.stream_fetch_sessions: "dependency_relations",
    edges.stream_hourly_volume: "dependency_relations",
    edges.stream_resolve_edges: "bronze_lines",
}


@pytest.mark.parametrize("stream", STREAMED_TABLES)
def test_shuffled_batches_with_a_stop_in_the_middle(
    spark, awkward_rows, awkward_dir, tmp_path, monkeypatch, stream
):
    table = STREAMED_TABLES[stream]
    output = f"{tmp_path}/output"
    shuffled = Random(6).sample(awkward_rows[table], len(awkward_rows[table]))
    data_dir = rows.write_tables(tmp_path, **awkward_rows | {table: shuffled[::3]})
    stream(spark, data_dir, output)

    append = AppendTable.append

    def append_and_stop(*args):
        append(*args)
        raise InterruptedError

    for part in (1, 2):
        rows.write_tables(tmp_path, **{table: shuffled[part::3]})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", append_and_stop)
        stream(spark, data_dir, output, Pace(max_files=1))

    result = stream(spark, data_dir, output, Pace(max_files=1))
    assert_same_rows(result, run_reference_sql(awkward_dir, stream.__name__))


def test_a_late_edge_joins_two_visits(spark, tmp_path):
    def visits_after(*minutes):
        arrived = [rows.edge("r", "p", rows.at(minutes=minute)) for minute in minutes]
        data_dir = rows.write_tables(tmp_path, dependency_relations=arrived)
        sessions = edges.stream_fetch_sessions(
            spark, data_dir, f"{tmp_path}/out", gap=timedelta(minutes=5)
        )
        return to_multiset(sessions.select("edges"))

    assert visits_after(0, 0, 10) == {(2,): 1, (1,): 1}
    assert visits_after(5) == {(4,): 1}


def test_a_silver_table_can_be_streamed_as_it_grows(spark, awkward_dir, tmp_path):
    stored = read_table(spark, awkward_dir, "dependency_relations").withColumn(
        "load_id", F.lit(1)
    )
    for loads in (1, 2):
        append_silver(stored, str(tmp_path), "dependency_relations", f"load-{loads}")
        lifetimes = edges.stream_edge_lifetimes(spark, str(tmp_path), f"{tmp_path}/out")
        assert lifetimes.select(F.sum("sightings")).first()[0] == loads * stored.count()


def test_a_load_in_many_batches_stores_each_edge_a_bounded_number_of_times(
    spark, tmp_path
):
    package = rows.component("npm", "liba", rows.at())
    edge = ("dependency_relations", rows.edge("repository", package["id"], rows.at()))
    for number, (folder, row) in enumerate([edge, ("components", package)] * 2):
        line = {
            "line_id": number,
            "folder": folder,
            "file_name": "1.jsonl",
            "load_id": 1,
        }
        data_dir = rows.write_tables(
            tmp_path, bronze_lines=[line | {"line": rows.json_line(row)}]
        )
    resolved = edges.stream_resolve_edges(
        spark, data_dir, f"{tmp_path}/out", Pace(max_files=1)
    )
    assert to_multiset(resolved.select("child_purl")) == {(package["purl"],): 2}
    assert spark.read.parquet(f"{tmp_path}/out/resolved/changes").count() <= 4
