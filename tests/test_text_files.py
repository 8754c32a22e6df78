"""Tests for the overhead of writing many individually named text files."""

from pyspark.sql.functions import col, format_string, lit

from gazelake.sources import text_files


def test_filesystem_lookup_is_not_repeated_per_file(spark, tmp_path, monkeypatch):
    calls = []
    original_hadoop_path = text_files.hadoop_path
    monkeypatch.setattr(
        text_files,
        "hadoop_path",
        lambda *args: calls.append(args) or original_hadoop_path(*args),
    )
    ids = spark.range(20).toDF("file_id")
    files = ids.withColumn(
        "file", format_string("file:%s/%d/notes.txt", lit(str(tmp_path)), "file_id")
    )
    text_files.write_text_files(
        files,
        ids.withColumns({"position": lit(0), "line": col("file_id").cast("string")}),
    )
    assert all(
        (tmp_path / str(file_id) / "notes.txt").read_text() == f"{file_id}\n"
        for file_id in range(20)
    )
    assert len(calls) <= 2
