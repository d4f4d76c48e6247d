"""Compare the skew-resistant ordering operators with standard window functions and NumPy."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.comparison import to_multiset, records
from tests.support.rows import at
from tests.support.sessions import create_df, settings
from vulnlake.operators import ordering


@pytest.fixture(autouse=True)
def several_ranges(spark):
    """Disable AQE partition coalescing so small test inputs span multiple range partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_lag_lead_crosses_partition_boundaries(spark):
    rng = Random(1)
    events = {
        (rng.choice("aab"), at(minutes=rng.randrange(-400, 400))) for _ in range(150)
    }
    df = create_df(
        spark,
        "key string, time timestamp, note int",
        [(*event, rng.choice((1, None))) for event in events],
    )
    window = Window.partitionBy("key").orderBy("time")
    expected_df = df.select(
        "*",
        F.row_number().over(window) - 1,
        F.lag(F.struct("time", "note")).over(window),
        F.lead("time").over(window),
    )
    assert to_multiset(
        ordering.with_lag_lead(df, "key", "time", ["note"])
    ) == to_multiset(expected_df)


def test_hot_key_is_spread_across_partitions(spark):
    df = spark.range(4000).select(
        F.lit("hot").alias("key"), F.hash("id").alias("value")
    )
    partition_sizes_df = (
        ordering.with_sequence_number(df, ["key", "value"]).groupBy("id_range").count()
    )
    assert partition_sizes_df.select(F.max("count")).first()[0] < 1000


def test_competition_rank_gives_ties_equal_rank(spark):
    df = spark.range(300).select(
        *(F.pmod(F.xxhash64("id", F.lit(name)), 4).alias(name) for name in "abc")
    )
    expected_df = df.withColumn(
        "rank", F.rank().over(Window.orderBy(*map(F.desc, "abc")))
    )
    assert to_multiset(
        ordering.with_competition_rank(df, df.columns, "rank")
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("interpolate, method", [(True, "linear"), (False, "lower")])
def test_weighted_quantiles_are_exact(spark, interpolate, method):
    rng = Random(2)
    data = [
        ("many", rng.randrange(-40, 90) / 8, rng.randrange(1, 5)) for _ in range(80)
    ]
    data.append(("one", 3.5, 1))
    quantiles = {"least": 0.0, "median": 0.5, "p93": 0.93, "most": 1.0}
    df = create_df(spark, "key string, value double, weight bigint", data)
    result = records(
        ordering.weighted_quantiles(df, "key", quantiles, interpolate=interpolate)
    )
    assert len(result) == 2
    for row in result:
        values = [
            value
            for key, value, weight in data
            if key == row["key"]
            for _ in range(weight)
        ]
        assert row["total"] == len(values)
        expected = np.quantile(values, list(quantiles.values()), method=method)
        assert [row[name] for name in quantiles] == pytest.approx(expected)
