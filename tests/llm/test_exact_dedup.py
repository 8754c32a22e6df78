"""Tests for streaming deduplication across micro-batches, restarts and hash collisions."""

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, length, lit

from gazelake.llm import exact_dedup, queries, sql, stages
from gazelake.llm.exact_dedup import StreamingDeduplicator
from gazelake.llm.locators import ensure_parquet_source
from gazelake.sources import keyed_tables
from gazelake.sources.outputs import Output
from tests.comparing import assert_tables_equal
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, get_corpus_path


def append_documents(spark, rows, input_dir):
    documents(spark, rows).withColumn("_metadata", lit(1)).coalesce(1).write.mode(
        "append"
    ).parquet(str(input_dir))


def reference_decisions(rows):
    expected = []
    for text in {text or "" for _, text in rows}:
        ids = sorted(
            (doc_id for doc_id, doc_text in rows if (doc_text or "") == text),
            key=lambda i: (i is not None, i or 0),
        )
        expected += [
            (doc_id, ids[-1], len(ids), rank == len(ids))
            for rank, doc_id in enumerate(ids, 1)
        ]
    return to_multiset(expected)


def decisions(deduplicator):
    return to_multiset(
        deduplicator.decisions().select("doc_id", "keep_id", "group_size", "kept")
    )


def test_query_matches_reference_sql(spark):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{get_corpus_path()}/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(sql.EXACT_DUPLICATES).to_arrow_table()
    assert_tables_equal(queries.exact_duplicates(spark, get_corpus_path()), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_keeps_one_row_per_distinct_text(spark, tmp_path, rows):
    append_documents(spark, rows, tmp_path / "in box")
    deduplicator = StreamingDeduplicator(
        spark, str(tmp_path / "in box"), str(tmp_path / "state")
    ).catch_up()
    assert decisions(deduplicator) == reference_decisions(rows)
    assert to_multiset(deduplicator.survivors().select("doc_id")) == to_multiset(
        (row[0],) for row in reference_decisions(rows) if row[3]
    )


def test_resolves_hash_collisions_by_content_across_restarts(spark, tmp_path):
    first_batch = [(5, "aa"), (6, "bb"), (7, "bb"), (8, "c")]
    second_batch = [(1, "aa"), (2, "bb"), (9, "cc"), (10, "c")]
    for rows in (first_batch, second_batch):
        append_documents(spark, rows, tmp_path / "inbox")
        deduplicator = StreamingDeduplicator(
            spark,
            str(tmp_path / "inbox"),
            str(tmp_path / "state"),
            lambda text: length(text).cast("string"),
        ).catch_up()
    assert decisions(deduplicator) == reference_decisions(first_batch + second_batch)
    assert to_multiset(
        deduplicator.ledger().select("digest", "first_id").distinct()
    ) == to_multiset([("2", 5), ("1", 8)])
    assert list(
        (tmp_path / "state" / "checkpoint" / "state").rglob("*.changelog")
    ), "the state is kept by RocksDB"


def test_query_and_stage_handle_partitioned_input(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumn(
        "lang", expr("elt(pmod(hash(doc_id), 3) + 1, 'en', 'd e', NULL)")
    )
    docs_df.write.partitionBy("lang").parquet(f"{tmp_path}/documents.parquet")
    expected = reference_decisions(EDGE_CASE_ROWS)
    assert (
        to_multiset(queries.exact_duplicates(spark, str(tmp_path)).drop("text_sha256"))
        == expected
    )
    deduped_df = stages.drop_exact_copies(
        spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
    )
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        row[:1] for row in expected if row[3]
    )
    assert to_multiset(deduped_df) <= to_multiset(docs_df.select(deduped_df.columns))


def test_discovers_new_partitions_across_restarts_and_compacts_ledger(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "FOLD", 2)
    monkeypatch.setattr(exact_dedup, "_FILES_PER_LOOKUP", 2)
    rows_by_lang = {
        "en": [(5, "aa"), (6, "b")],
        "de": [(1, "aa"), (7, "c")],
        "fr": [(9, "b"), (2, "c"), (3, "zz")],
    }
    for lang, rows in rows_by_lang.items():
        docs_df = (
            documents(spark, rows)
            .withColumn("lang", lit(lang))
            .repartition(3, "doc_id")
        )
        docs_df.write.mode("append").partitionBy("lang").parquet(f"{tmp_path}/inbox")
        deduplicator = StreamingDeduplicator(
            spark,
            f"{tmp_path}/inbox",
            f"{tmp_path}/state",
            lambda text: length(text).cast("string"),
        ).catch_up()
    assert decisions(deduplicator) == reference_decisions(
        sum(rows_by_lang.values(), [])
    )
    versions = Output(spark, f"{tmp_path}/state/ledger").versions()
    assert [(version.since, version.number) for version in versions] == [(0, 1), (2, 2)]


def test_replaying_uncommitted_batch_is_idempotent(spark, tmp_path):
    class CrashingDeduplicator(StreamingDeduplicator):
        def _record(self, batch_df, batch_id):
            super()._record(batch_df, batch_id)
            raise OSError("the machine is gone")

    args = (spark, str(tmp_path / "inbox"), str(tmp_path / "state"))
    append_documents(spark, [(3, "x"), (4, "x")], tmp_path / "inbox")
    with pytest.raises(StreamingQueryException):
        CrashingDeduplicator(*args).catch_up()
    append_documents(spark, [(1, "x")], tmp_path / "inbox")
    deduplicator = StreamingDeduplicator(*args).catch_up()
    assert to_multiset(
        deduplicator.ledger().select("doc_id", "first_id")
    ) == to_multiset([(3, 3), (4, 3), (1, 3)])


def test_reuses_source_directory_only_for_unfiltered_scan(spark, tmp_path):
    append_documents(spark, [(1, "x"), (2, "y")], tmp_path / "in box")
    source_df = spark.read.parquet(str(tmp_path / "in box"))
    assert ensure_parquet_source(source_df).endswith("/in box")
    assert to_multiset(
        spark.read.parquet(ensure_parquet_source(source_df.where("doc_id = 2"))).select(
            "doc_id"
        )
    ) == {(2,): 1}
