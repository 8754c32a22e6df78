"""Tests for how keyed tables distribute large writes across tasks."""

from pyspark.sql.functions import input_file_name

from gazelake.operators import groups
from gazelake.sources.keyed_tables import SHELVES, KeyedTable
from gazelake.sources.outputs import Output
from tests.building import values


def test_single_large_partition_is_sorted_by_many_tasks_into_few_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 250)
    output = Output(spark, str(tmp_path))
    df = spark.range(10_000, numPartitions=1)
    table = KeyedTable(output, "rows", ["id"])
    with output.publish() as version:
        written_df = table.write_evenly(version, df)
    rows_per_file = [
        count for _, count in written_df.groupBy(input_file_name()).count().collect()
    ]
    assert (
        max(rows_per_file) < 350
        and len(rows_per_file) < groups.task_count(spark, 10_000) + SHELVES
    )
    assert values(table.read()) == values(df)
    assert values(table.lookup(spark.range(5, 7), df.schema)) == [(5,), (6,)]
