"""Signed rows, and a table of loads as it is appended to, corrected, compacted and followed."""

from __future__ import annotations

import itertools
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tests.support.bucket import get_bucket_uri
from tests.support.comparison import (
    assert_same_rows,
    to_multiset,
    run_reference_sql,
    records,
)
from tests.support.sessions import create_df, settings, written_plans
from vulnlake.operators import changes
from vulnlake.operators.key_ranges import FILE_NO, repartition_by_file
from vulnlake.plans.gold.refresh import refresh_fact_incrementally
from vulnlake.plans.silver.compaction import (
    compact_silver,
    import_history,
    run_compaction,
)
from vulnlake.schemas import BIGINT, STRING, record
from vulnlake.session import for_each_concurrently, run_concurrently
from vulnlake.sources import loads
from vulnlake.sources.gold import FACT_TABLE
from vulnlake.sources.loads import LoadTable
from vulnlake.sources.silver import SORT_KEYS, open_silver_table
from vulnlake.streaming import edges, exposure

EDGES_TABLE = "dependency_relations"
TABLE_SCHEMA = "key string, value bigint, load_id bigint"


def make_load_table(spark, path):
    return LoadTable(spark, f"{path}/table", record(key=STRING, value=BIGINT), ("key",))


def sum_deltas(signed):
    totals = Counter()
    for row in records(signed):
        *content, delta = row.values()
        totals[tuple(content)] += delta
    return {content: delta for content, delta in totals.items() if delta}


def read_compacted_keys(table_folder: Path, names):
    """The keys in each file of the last compaction, in the order of the files."""
    folders = max(table_folder.glob("compacted=*")).glob("file_no=*")
    files = []
    for folder in sorted(folders, key=lambda each: int(each.name.partition("=")[2])):
        (file,) = folder.glob("*.parquet")
        stored = pq.ParquetFile(file).read(list(names)).to_pylist()
        files.append([tuple(value or "" for value in row.values()) for row in stored])
    return files


def assert_well_partitioned(files, target):
    keys = list(itertools.chain(*files))
    assert keys == sorted(keys)
    assert max(map(len, files)) <= 2 * target
    assert len(files) == 1 or len(keys) / len(files) >= target / 2
    spanning = {
        one[-1]
        for one, following in itertools.pairwise(files)
        if one[-1] == following[0]
    }
    assert all(keys.count(key) > target for key in spanning)


def test_changes_take_the_latest_copies_first(spark):
    stored = [("a", 1), ("a", 2), ("a", 2), ("a", 3), (None, 1), ("b", 1)]
    aged = create_df(spark, "key string, age int", stored)
    wanted = create_df(
        spark, "key string, delta bigint", [("a", -2), (None, -1), ("c", 25_000)]
    )
    dated = changes.get_retractions_with_age(aged, wanted, "age")
    assert sum_deltas(dated) == {("a", 3): -1, ("a", 2): -1, (None, 1): -1}
    result = changes.apply_changes(aged.drop("age"), wanted)
    assert to_multiset(result) == {("a",): 2, ("b",): 1, ("c",): 25_000}
    assert sum_deltas(changes.compute_changes(result, aged.drop("age"))) == sum_deltas(
        wanted
    )


def test_the_changes_between_any_two_positions_outlast_a_compaction(spark, tmp_path):
    table = make_load_table(spark, get_bucket_uri(spark, tmp_path))
    random = Random(3)
    history = [Counter()]

    def some(*load_ids):
        choices = (["a", "b", None], [1, None], load_ids)
        return [tuple(map(random.choice, choices)) for _ in range(12)]

    def append(name):
        added = some(1, 2, None)
        table.append(create_df(spark, TABLE_SCHEMA, added), name)
        history.append(history[-1] + Counter(added))

    def replace(load_id):
        given = some(load_id)[:5]
        table.replace_loads(*[create_df(spark, TABLE_SCHEMA, given)] * 2)
        others = Counter(row for row in history[-1].elements() if row[2] != load_id)
        history.append(others + Counter(given))

    def check(span):
        after, through = span
        expected = history[through].copy()
        expected.subtract(history[after])
        assert sum_deltas(table.changes(after, through)) == {
            row: n for row, n in expected.items() if n
        }

    append("first")
    append("second")
    replace(1)
    replace(None)
    assert [folder.remove_own() for folder in table.compact(4)] == [True] * 4
    append("third")
    replace(1)
    table.append(create_df(spark, TABLE_SCHEMA, some(1)), "first")
    assert (table.position(), to_multiset(table.read())) == (6, history[-1])
    for_each_concurrently(spark, check, itertools.combinations(range(7), 2))


def test_a_batch_counts_once_it_is_in_the_log(spark, tmp_path, monkeypatch):
    table = make_load_table(spark, tmp_path)
    given = create_df(spark, TABLE_SCHEMA, [("a", 1, 1), ("b", 1, 2)])
    for add in (table.append, table.append_loads):
        before = to_multiset(table.read())
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(LoadTable, "_enter", None)
            add(given, add.__name__)
        assert to_multiset(table.read()) == before
        add(given, add.__name__)
        add(given, add.__name__)
        assert to_multiset(table.read()) == before + to_multiset(given)
    for_each_concurrently(spark, lambda name: table.append(given, name), "wxyz")
    assert (table.position(), table.read().count()) == (7, 12)


def test_plain_files_are_not_hidden_by_a_new_log(spark, tmp_path):
    data_dir = rows.write_tables(tmp_path, components=[])
    with pytest.raises(FileExistsError, match="import"):
        open_silver_table(spark, data_dir, "components").create()


def test_a_compaction_that_stops_or_meets_an_append(spark, tmp_path, monkeypatch):
    table = make_load_table(spark, tmp_path)
    random = Random(1)
    keys = [*["hot"] * 30, None, "é", "😀", "￿", *map(str, range(56))]
    given = [(random.choice(keys), 7, load) for load in range(3) for _ in range(100)]
    table.append_loads(create_df(spark, TABLE_SCHEMA, given), "days")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(loads, "file_ranges", None)
        table.compact(10)

    late = [("hot", 8, 9), ("new", 8, 9)]
    file_ranges = loads.file_ranges

    def ranges_after_an_append(*arguments):
        assert to_multiset(table.read()) == Counter(given)
        table.append(create_df(spark, TABLE_SCHEMA, late), "late")
        return file_ranges(*arguments)

    with monkeypatch.context() as patch:
        patch.setattr(loads, "file_ranges", ranges_after_an_append)
        table.compact(10)
    everything = Counter(given + late)
    assert (table.compacted().count(), to_multiset(table.read())) == (
        len(given),
        everything,
    )
    assert to_multiset(table.lookup("hot")) == {
        row: n for row, n in everything.items() if row[0] == "hot"
    }

    assert len(table.compact(10)) == 2
    files = read_compacted_keys(tmp_path / "table", ["key"])
    assert_well_partitioned(files, 10)
    assert sum(("hot",) in file for file in files) > 5
    for key in ("é", None):
        found = table.lookup(key)
        assert (
            to_multiset(found)
            == {row: n for row, n in everything.items() if row[0] == key}
            != {}
        )
        assert len(found.inputFiles()) == 1

    before = set(tmp_path.rglob("*"))
    assert table.compact(10) == []
    assert (set(tmp_path.rglob("*")), to_multiset(table.read())) == (before, everything)


@pytest.mark.parametrize("keys", [[], [*[None] * 9, *["hot"] * 13, "", *"aabcdé"]])
def test_a_compaction_knows_its_ranges_without_reading_its_files(spark, tmp_path, keys):
    table = make_load_table(spark, tmp_path)
    table.append(
        create_df(spark, TABLE_SCHEMA, [(key, None, None) for key in keys]), "only"
    )
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ), written_plans() as plans:
        table.compact(4)
    assert not any("/compacted=" in plan for plan in plans)

    key = F.struct("key")
    stored = (
        table.compacted().groupBy(FILE_NO).agg(F.min(key), F.max(key), F.count("*"))
    )
    (ranges,) = tmp_path.glob("table.details/compacted=*/ranges")
    assert sorted(spark.read.parquet(str(ranges)).collect()) == sorted(stored.collect())
    assert to_multiset(table.read().select("key")) == Counter((key,) for key in keys)


def test_compacted_silver_has_every_key_where_it_says(
    spark, awkward_rows, awkward_dir, tmp_path
):
    result = records(
        compact_silver(
            spark, awkward_dir, get_bucket_uri(spark, tmp_path), target_rows=12
        )
    )
    for name, time in {"components": "last_update", EDGES_TABLE: "detected_at"}.items():
        folder = tmp_path / f"{name}.parquet"
        files, times = read_compacted_keys(folder, SORT_KEYS[name]), {}
        assert_well_partitioned(files, 12)
        assert len(list(folder.rglob("*.parquet"))) == len(files)
        for row in awkward_rows[name]:
            times.setdefault(tuple(row[key] for key in SORT_KEYS[name]), []).append(
                row[time]
            )
        expected = set()
        for key, seen in times.items():
            holding = [number for number, file in enumerate(files, 1) if key in file]
            both_keys = (*key, "")[:2]
            expected.add(
                (*both_keys, len(seen), min(seen), max(seen), holding[0], holding[-1])
            )
        assert {
            tuple(row.values())[1:] for row in result if row["table_name"] == name
        } == expected


def test_a_compaction_leaves_the_files_of_other_runs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr("vulnlake.sources.files._OWN_ATTEMPT", ".attempt-earlier-")
        import_history(spark, awkward_dir, str(tmp_path), ["advisories"])
    (replaced,) = run_compaction(spark, str(tmp_path))
    assert any(Path(replaced).glob("*.parquet"))


def test_resumed_followers_equal_fresh_ones_after_loads_shrink(
    spark, awkward_rows, awkward_dir, tmp_path
):
    silver = f"{tmp_path}/silver"
    table = open_silver_table(spark, silver, EDGES_TABLE)
    streams = [exposure.stream_findings, edges.stream_edge_lifetimes]
    streams += [edges.stream_fetch_sessions, edges.stream_hourly_volume]

    def follow():
        jobs = [
            lambda job=job: job(spark, silver, f"{tmp_path}/{job.__name__}")
            for job in streams
        ]
        jobs.append(
            lambda: refresh_fact_incrementally(
                spark, silver, f"{tmp_path}/fact", [None]
            )
        )
        return run_concurrently(spark, *jobs)

    import_history(spark, awkward_dir, silver)
    follow()
    stored = table.read()
    table.append(stored.filter("depth = 1"), "again")
    redone = stored.filter("load_id % 2 = 1")
    table.replace_loads(
        redone.filter("depth = 2").union(redone.filter("version = ''")), redone
    )
    for folder in table.compact(500):
        folder.remove_own()
    revisions = open_silver_table(spark, silver, "advisories")
    revisions.apply(
        changes.to_changes(revisions.read().filter("_row_id < 'r3'"), -1), "fewer"
    )

    remaining = records(table.read().drop("load_id"))
    assert 0 < len(remaining) < len(awkward_rows[EDGES_TABLE])
    shrunk = {EDGES_TABLE: remaining, "advisories": records(revisions.read())}
    fresh = rows.write_tables(tmp_path / "fresh", **awkward_rows | shrunk)
    for name, result in zip(
        [*(job.__name__ for job in streams), FACT_TABLE], follow(), strict=True
    ):
        assert_same_rows(result.drop("refresh_no"), run_reference_sql(fresh, name))


def test_a_task_sorts_a_bounded_part_of_a_table_however_few_partitions_are_set(spark):
    place = F.struct(F.lit("file").alias("file_path"), F.col("id").alias("row_index"))
    key = F.greatest("id", F.lit(299_999))
    table = spark.range(600_000).select(key.alias("key"), place.alias("place"))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        dealt = repartition_by_file(table, ["key"], 50_000)
        files = dealt.groupBy(F.spark_partition_id(), FILE_NO).count().collect()
    assert sorted(row[1:] for row in files) == [
        (number, 50_000) for number in range(1, 13)
    ]
    assert max(Counter(task for task, _, _ in files).values()) <= 4
