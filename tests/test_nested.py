"""Tests for JSON parsing, flattening and schema evolution. The malformed JSON is synthetic."""

from __future__ import annotations

import itertools
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import rows
from tests.support.comparison import to_multiset, records
from tests.support.sessions import create_df
from vulnlake.operators.documents import (
    fingerprint,
    scalar_to_json,
    with_parsed_document,
)
from vulnlake.operators.evolution import LINEAGE_COLUMNS
from vulnlake.operators.nested import (
    assign_row_lineage,
    flatten_structs,
    unnest_child_tables,
)
from vulnlake.plans.feed.job import advisory_cursor_log, unnest_advisory_lists
from vulnlake.plans.silver.evolution import evolve_bronze_schema
from vulnlake.plans.steps.loading import evolved_lines

LOADS = (
    {"id": 1, "stars": 5, "ratio": 1, "huge": 2**62 + 1},
    {
        "id": 2,
        "stars": "5k",
        "ratio": 0.5,
        "huge": 0.5,
        "ID": True,
        "tags": ["a"],
        "a.b": None,
    },
)


def documents(spark, texts):
    return with_parsed_document(
        create_df(spark, "text string", [(t,) for t in texts]), F.col("text"), "object"
    )


def write_schema_drift_lines(directory, loads=LOADS):
    lines = [
        {
            "folder": "components",
            "file_name": "x.jsonl",
            "load_id": load_id,
            "landed_at": rows.at(load_id),
            "line": json.dumps(record),
        }
        for load_id, record in enumerate(loads)
    ]
    return rows.write_tables(directory, bronze_lines=lines)


def test_object_parsing_requires_single_valid_object(spark):
    valid = ["{}", ' {"a": 1}\n']
    invalid = [
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        '{},"end of the parsed document"',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": ',
        "{'a': 1}",
        '{"a": NaN}',
        "[{}]",
        "",
        None,
    ]
    parsed_df = documents(spark, valid + invalid).filter(F.col("document").isNotNull())
    assert [row.text for row in parsed_df.select("text").collect()] == valid


def test_array_parsing_requires_single_valid_array(spark):
    valid = {"[]": 0, ' [null, 7, "x", [], {}]\n': 5}
    invalid = [
        "[1,]",
        "[{]",
        '[{"a": 01}, 2]',
        "[] []",
        "[],[1]",
        "[]]",
        "[1] x",
        "[NaN]",
        "{}",
        "[",
    ]
    df = create_df(spark, "text string", [(text,) for text in (*valid, *invalid)])
    sizes_df = with_parsed_document(df, F.col("text"), "array").select(
        "text", F.array_size("document")
    )
    assert dict(sizes_df.collect()) == valid | dict.fromkeys(invalid)


def test_duplicate_keys_and_long_strings_parse_in_new_session(spark, tmp_path):
    new_session = spark.newSession()
    texts = ['{"a": {"x": 1, "x": "last"}}', json.dumps({"a": {"x": "y" * 21_000_000}})]
    lengths_df = documents(new_session, texts).select(
        F.length(F.variant_get("document", "$.a.x", "string"))
    )
    assert to_multiset(lengths_df) == {(4,): 1, (21_000_000,): 1}

    body = '[{"updated_at": "20260701T100000Z", "x": 1, "x": 2}]'
    data_dir = rows.write_tables(
        tmp_path, advisory_pages=[rows.make_feed_page(1, rows.at(), body)]
    )
    log_df = advisory_cursor_log(spark.newSession(), data_dir)
    assert to_multiset(log_df.select("bad_pages", "loaded")) == {(0, 1): 1}


def test_json_exceeding_parser_limits_parses_only_if_valid(spark):
    def nest(inner, depth=2500):
        return "[" * depth + inner + "]" * depth

    long_key = '"' + "k" * 60_000 + '"'
    valid = [
        "1" * 1001,
        "-0." + "1" * 5000 + "e-7",
        f"{{{long_key} : 1}}",
        nest('"]["', 100_000),
    ]
    valid += [
        nest(f'{{"é": [{nest("1")}, {nest("")}]}}', depth) for depth in range(995, 1001)
    ]
    invalid = [
        nest("1,"),
        nest("01"),
        nest("{]"),
        nest("1 2"),
        nest("1")[:-1],
        nest("1") + "]",
    ]
    invalid += [
        nest("[}"),
        nest('"\\x"'),
        "0" + "1" * 1001,
        "1" * 1001 + ".",
        nest("1") + "} {",
    ]
    invalid += [f'{{{long_key[:-1]}\\x": 1}}', f'{{{long_key[:-1]}\\x":}}']
    parsed_df = documents(
        spark, [f'{{"id": {n}, "x": {x}}}' for n, x in enumerate(valid + invalid)]
    )
    ids = to_multiset(parsed_df.select(F.variant_get("document", "$.id", "int")))
    assert ids == {(i,): 1 for i in range(len(valid))} | {(None,): len(invalid)}


def test_each_numeric_value_has_one_unique_fingerprint(spark):
    mantissas = [
        "0",
        "0.0",
        "7",
        "7.00",
        "70",
        "0.07",
        "123.45",
        "9" * 38,
        "9" * 38 + ".0",
        "9" * 39,
    ]
    mantissas += [
        "0." + "0" * 37 + "7",
        "0." + "0" * 38 + "7",
        "7" + "0" * 37,
        "7" + "0" * 38,
    ]
    exponents = [
        "",
        "e0",
        "E+1",
        "e-1",
        "e-2",
        "e37",
        "e38",
        "e-38",
        "e-39",
        "e-400",
        "e0400",
    ]
    numbers = list(map("".join, itertools.product(["", "-"], mantissas, exponents)))
    df = create_df(spark, "number string", [(number,) for number in numbers])
    parsed_df = with_parsed_document(
        df, F.format_string("[%s ]", "number"), "array", exact_numbers=True
    )
    value = F.get("document", 0)
    actual = to_multiset(
        parsed_df.select("number", scalar_to_json(value), fingerprint(value))
    )
    assert all(
        Decimal(number) == Decimal(serialized) for number, serialized, _ in actual
    )
    pairs = {(Decimal(number), digest) for number, _, digest in actual}
    assert (
        len(pairs)
        == len(set(map(Decimal, numbers)))
        == len({digest for _, digest in pairs})
    )


def test_fingerprint_depends_on_content_not_serialization(spark):
    equivalent = [
        '{"a": 1, "b": [{"c": "x"}]}',
        '{"z": null, "b": [{"d": null, "a": null, "b": null, "c": "\\u0078"}], "a": 1.0}',
    ]
    distinct = [
        '{"a": [1, 2]}',
        '{"a": [2, 1]}',
        '{"a": [null, 1, 2]}',
        '{"a": "\\"k\\":null"}',
        '{"a": ""}',
    ]
    distinct += [
        '{"a": ",}"}',
        '{"a": "}"}',
        '{"a": ["x,", ":null"]}',
        '{"a": "\\u0001"}',
    ]
    fingerprints = [
        row[0]
        for row in documents(spark, equivalent + distinct)
        .select(fingerprint(F.col("document")))
        .collect()
    ]
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == len(distinct) + 1


def test_flattens_structs_recursively(spark):
    nested_df = spark.sql(
        "SELECT 1 AS `a.b`, named_struct('c', named_struct('d', 2), 'e', array(3)) AS s"
    )
    assert records(flatten_structs(nested_df)) == [
        {"a.b": 1, "s__c__d": 2, "s__e": [3]}
    ]


def test_unnests_arrays_into_child_tables(spark):
    source_df = create_df(
        spark,
        "place int, tags array<string>, parts array<struct<sizes: array<int>>>",
        [
            (1, ["x", None], [{"sizes": [7]}, None]),
            (2, ["x", None], []),
            (3, None, None),
        ],
    )
    tables = unnest_child_tables(
        assign_row_lineage(source_df, ["place"]), "t", inherit=["place"]
    )
    assert list(tables) == ["t", "t_tags", "t_parts", "t_parts_sizes"]
    assert tables["t"].select("_row_id").distinct().count() == 3
    assert set(
        to_multiset(tables["t_tags"].select("place", "list_index", "value"))
    ) == {
        (place, index, value)
        for place in (1, 2)
        for index, value in enumerate(["x", None])
    }
    (size_row,) = records(tables["t_parts_sizes"])
    parent_indexes = [
        part["list_index"]
        for part in records(tables["t_parts"])
        if part["_row_id"] == size_row["_parent_id"]
    ]
    assert (size_row["value"], parent_indexes) == (7, [0])


def test_child_rows_have_one_parent_and_invalid_pages_are_quarantined(
    spark, awkward_dir, tmp_path
):
    children_df = unnest_advisory_lists(spark, awkward_dir, str(tmp_path))
    parent_counts = to_multiset(
        spark.read.parquet(f"{tmp_path}/advisories").select("_row_id")
    )
    assert {
        parent_counts[key] for key in to_multiset(children_df.select("_parent_id"))
    } == {1}
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert sorted(row.page_id for row in quarantined_df.collect()) == [
        100,
        101,
        102,
        103,
    ]


def test_schema_evolution_is_lossless(spark, tmp_path):
    data_dir = write_schema_drift_lines(tmp_path)
    evolve_bronze_schema(spark, data_dir, f"{tmp_path}/out")
    output_df = spark.read.parquet(f"{tmp_path}/out/folder=components")
    assert to_multiset(output_df) == to_multiset(evolved_lines(spark, data_dir))
    assert records(output_df.drop(*LINEAGE_COLUMNS).orderBy("id")) == [
        {
            "huge": str(2**62 + 1),
            "id": 1,
            "ratio": 1.0,
            "stars": "5",
            "ID_": None,
            "tags": None,
        },
        {
            "huge": "0.5",
            "id": 2,
            "ratio": 0.5,
            "stars": "5k",
            "ID_": True,
            "tags": '["a"]',
        },
    ]


def test_schema_evolution_keeps_all_fields_of_wide_records(spark, tmp_path):
    wide_record = {f"field_{i:04d}": i for i in range(1005)}
    evolve_bronze_schema(
        spark, write_schema_drift_lines(tmp_path, [wide_record]), f"{tmp_path}/out"
    )
    output_df = spark.read.parquet(f"{tmp_path}/out/folder=components")
    assert records(output_df.drop(*LINEAGE_COLUMNS)) == [wide_record]
