"""Test rendezvous sharding against a pure-Python reference, and its rebalancing guarantees when shards change."""

import math
import struct
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from gazelake.llm import queries, rendezvous
from gazelake.llm.rendezvous import (
    assign_shards,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from tests.plans import get_physical_plan

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(doc_id % 40, 5)) for doc_id in range(300)),
]
WEIGHTS = {0: 1.0, 3: 2.0, 7: 0.5, 11: 4.5}
SPARK_SEED = 42


def reference_shard(key: object, weights: dict[int, float]) -> int:
    key_hash = (
        SPARK_SEED if key is None else xxh64_intdigest(str(key).encode(), SPARK_SEED)
    )

    def score_shard(shard: int) -> float:
        shard_hash = xxh64_intdigest(
            struct.pack("<i", shard),
            xxh64_intdigest(struct.pack("<Q", key_hash), SPARK_SEED),
        )
        return weights[shard] / -math.log((((shard_hash ^ 2**63) >> 12) + 0.5) / 2**52)

    return max(weights, key=score_shard)


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_assignments_match_reference(spark, tmp_path):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.shard_assignments(spark, str(tmp_path))
    eight_shards, nine_shards = (dict.fromkeys(range(count), 1.0) for count in (8, 9))
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    assert to_multiset(report.drop("slot")) == to_multiset(
        (
            doc_id,
            len(text) + 1,
            crc32(text),
            "key",
            reference_shard(doc_id, eight_shards),
            reference_shard(doc_id, nine_shards),
        )
        for doc_id, text in encoded_rows
    )
    assert_contiguous_slots(report.collect())
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    assert "Python" not in get_physical_plan(
        report
    ) and "Arrow" not in get_physical_plan(report)


def test_assignment_preserves_columns_and_is_independent_of_partitioning(large_scale):
    docs = documents(large_scale, ROWS).withColumns(
        {"position": lit(1), "record": lit(2), "a.b": lit(3)}
    )
    first_df, second_df = (
        assign_shards(
            docs.repartition(n_partitions), col("doc_id"), WEIGHTS, ties=[col("text")]
        )
        for n_partitions in (1, 7)
    )
    assert to_multiset(first_df) == to_multiset(second_df)
    assert to_multiset(first_df.drop("shard", "slot")) == to_multiset(
        docs.drop("shard")
    )
    assert all(
        row.shard == reference_shard(row.doc_id, WEIGHTS) for row in first_df.collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_sizes = dict(
        spark.range(80_000).groupBy(shard_for_key(col("id"), WEIGHTS)).count().collect()
    )
    assert shard_sizes == pytest.approx(
        {shard: 10_000 * weight for shard, weight in WEIGHTS.items()}, rel=0.04
    )


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (WEIGHTS | {5: 2.0}, "to_shard", 5, 2 / 10),
        ({0: 1.0, 7: 0.5, 11: 4.5}, "from_shard", 3, 2 / 8),
        (WEIGHTS | {0: 3.0}, "to_shard", 0, 3 / 10 - 1 / 8),
    ],
)
def test_changing_one_shard_moves_only_its_share_of_rows(
    spark, after, side, shard, share
):
    moved_counts = dict(
        find_moved_rows(spark.range(40_000), col("id"), WEIGHTS, after)
        .groupBy(side)
        .count()
        .collect()
    )
    assert moved_counts == {shard: pytest.approx(40_000 * share, rel=0.04)}


def test_duplicates_share_a_shard_when_keyed_by_text(spark):
    assigned = assign_shards(
        documents(spark, ROWS), col("text"), 5, ties=[col("doc_id")]
    ).collect()
    assert (
        max(
            Counter(
                text for text, _ in {(row.text, row.shard) for row in assigned}
            ).values()
        )
        == 1
    )
    assert_contiguous_slots(assigned)


def test_heavily_duplicated_rows_get_deterministic_contiguous_slots(
    large_scale, monkeypatch
):
    monkeypatch.setattr(rendezvous, "MAX_ROWS_PER_POSITION", 20)
    docs = documents(
        large_scale,
        [*ROWS, *[(5, "again")] * 170, *[(None, None)] * 30],
        clashing=False,
    )
    first_df, second_df = (
        assign_shards(docs.repartition(n_partitions), col("doc_id"), 3, [col("text")])
        for n_partitions in (2, 5)
    )
    assert to_multiset(first_df) == to_multiset(second_df) and to_multiset(
        first_df.drop("shard", "slot")
    ) == to_multiset(docs)
    assert_contiguous_slots(first_df.collect())


def test_written_files_are_sorted_by_slot(spark, tmp_path):
    assigned = assign_shards(documents(spark, ROWS), col("doc_id"), 2, [col("text")])
    version = write_shards(assigned, str(tmp_path), slots_per_file=50)
    assert to_multiset(version.read("records").select(assigned.columns)) == to_multiset(
        assigned
    )
    for shard, n_rows, n_files in version.read("manifest").collect():
        paths = [
            next(tmp_path.glob(f"*/records/shard={shard}/slot_page={page}/*.parquet"))
            for page in range(n_files)
        ]
        assert [
            slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(n_rows))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), col("doc_id"), 8).count() == 0


@pytest.mark.parametrize("weights", [0, {}, {0: 1.0, 1: 0.0}, {0: math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="positive"):
        shard_for_key(col("doc_id"), weights)
