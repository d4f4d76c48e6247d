"""Tests for schemaless ingestion of feed records, checked against a pure-Python JSON traversal."""

from __future__ import annotations

import json
from collections import Counter

from tests.support import rows
from tests.support.comparison import to_multiset, run_reference_sql, records
from vulnlake.plans.feed.job import land_whole_advisories
from vulnlake.sources.tables import Tables


def values(node, table="advisories", index_path=(), column_path=()):
    column_name = "__".join(column_path or ["value"])
    if isinstance(node, dict):
        for key, child in node.items():
            yield from values(child, table, index_path, (*column_path, key))
    elif isinstance(node, list):
        for index, element in enumerate(node):
            yield from values(
                element, f"{table}_{column_name}", (*index_path, str(index))
            )
    elif isinstance(node, str):
        yield table, ".".join(index_path), column_name, "string", node, None
    elif isinstance(node, bool):
        yield table, ".".join(index_path), column_name, "boolean", json.dumps(
            node
        ), None
    elif node is not None:
        yield table, ".".join(index_path), column_name, "number", None, float(node)


def expected_values(page_bodies, loaded_keys):
    return Counter(
        (page_id, position, *value)
        for page_id, position in loaded_keys
        for value in values(json.loads(page_bodies[page_id])[position])
    )


def test_lands_all_values_of_loaded_sample_records(spark, sample_dir):
    page_bodies = dict(
        Tables(spark, sample_dir).pages.select("page_id", "body").collect()
    )
    loaded_keys = to_multiset(
        run_reference_sql(sample_dir, "load_advisory_feed").select(
            ["page_id", "position"]
        )
    )
    assert to_multiset(land_whole_advisories(spark, sample_dir)) == expected_values(
        page_bodies, loaded_keys
    )


def test_handles_schema_drift_and_column_name_collisions(spark, tmp_path):
    first_record = rows.make_feed_record("GHSA-1", rows.at(1), epss=0.5, a={"b": 1})
    second_record = rows.make_feed_record(
        "GHSA-2",
        rows.at(2),
        epss="high",
        EPSS=True,
        credits=[{"user": {"tags": ["x", None, [[7]]]}}, None, "anonymous", {}],
        empty={"list": [], "null": None},
        **{'odd/"näme".%*' * 12: [{"": "12", "page_id": 2**70}]},
    )
    pages = [
        rows.make_feed_page(1, rows.at(10), [first_record]),
        rows.make_feed_page(2, rows.at(11), [first_record, second_record]),
    ]
    for page in pages:
        data_dir = rows.write_tables(tmp_path, advisory_pages=[page])
        landed_df = land_whole_advisories(spark, data_dir, data_dir)
    page_bodies = {page["page_id"]: page["body"] for page in pages}
    expected = expected_values(page_bodies, [(1, 0), (2, 1)])
    assert Counter(tuple(row.values()) for row in records(landed_df)) == expected

    def read_bronze_rows(table):
        return spark.read.json(f"{tmp_path}/bronze/{table}/*").collect()

    credit_index_by_id = {
        row["_row_id"]: row["_list_index"]
        for row in read_bronze_rows("advisories_credits")
    }
    assert sorted(credit_index_by_id.values()) == [0, 1, 2, 3]
    assert {
        credit_index_by_id[row["_parent_id"]]
        for row in read_bronze_rows("advisories_credits_user__tags")
    } == {0}

    colliding_record = rows.make_feed_record(
        "GHSA-3", rows.at(3), a__b=2, a={"b": 3}, _row_id=4
    )
    rows.write_tables(
        tmp_path,
        advisory_pages=[rows.make_feed_page(3, rows.at(12), [colliding_record])],
    )
    numbers_df = land_whole_advisories(spark, data_dir, data_dir).filter(
        "number_value IN (1, 2, 3, 4)"
    )
    column_by_value = dict(numbers_df.select("number_value", "column_name").collect())
    assert column_by_value[1] == column_by_value[3] == "a__b"
    assert column_by_value[2].startswith("a__b~") and column_by_value[4].startswith(
        "_row_id~"
    )


def test_preserves_numeric_precision_in_bronze(spark, tmp_path):
    numbers = {"huge": "1e999", "long": "1" * 1200, "small": "-25e-61"}
    json_fields = "".join(f', "{name}": {number}' for name, number in numbers.items())
    body = f'[{{"updated_at": "2026-02-01T00:00:00Z"{json_fields}}}]'
    data_dir = rows.write_tables(
        tmp_path, advisory_pages=[rows.make_feed_page(1, rows.at(40), body)]
    )
    landed_df = land_whole_advisories(spark, data_dir, data_dir).filter(
        "kind = 'number'"
    )
    value_by_column = dict(landed_df.select("column_name", "number_value").collect())
    assert value_by_column == {name: float(number) for name, number in numbers.items()}
    ((line,),) = spark.read.text(f"{tmp_path}/bronze/advisories/*").collect()
    assert all(f'"{name}":{number}' in line for name, number in numbers.items())
