"""Tests for exact medians of many small groups, whose counts compress too well for Spark to size tasks by bytes."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from gazelake.operators import groups
from gazelake.operators.distributions import describe, value_counts
from tests.building import values


def test_ranking_task_count_scales_with_group_count(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 100)
    counts = value_counts(
        spark.range(2000).withColumn("key", col("id") % 1000), ["key"], "id"
    )
    actual = (
        describe(counts, ["key"])
        .select("key", "median", spark_partition_id().alias("task"))
        .collect()
    )
    assert {row.key: row.median for row in actual} == {
        key: key + 500 for key in range(1000)
    }
    assert max(Counter(row.task for row in actual).values()) < 100


def test_small_groups_are_not_counted_individually(spark, monkeypatch):
    df = spark.range(1000).select(expr("if(id < 50, null, id)").alias("key"))
    group_by_input_counts = []
    group_by = type(df).groupBy

    def spy_group_by(input_df, *keys):
        if isinstance(keys[0], str):
            group_by_input_counts.append(input_df.count())
        return group_by(input_df, *keys)

    monkeypatch.setattr(type(df), "groupBy", spy_group_by)
    small, large = groups.split_by_group_size(df, ["key"], 10)
    assert (small.count(), large.count(), group_by_input_counts) == (950, 50, [50])


@pytest.mark.parametrize("limit", [10, 11])
def test_groups_in_oversized_hash_bucket_are_split_by_exact_size(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(groups, "_SIZE_POOLS", 2)
    small, large = groups.split_by_group_size(
        spark.range(101).select((col("id") % 10).alias("key")), ["key"], limit
    )
    assert (small.count(), large and values(large)) == (
        (90, [(0,)] * 11) if limit == 10 else (101, None)
    )
