"""Exact substring deduplication with suffix arrays: remove passages that already occur in an earlier document.

Candidate passages are hash-partitioned into shards by their ``home`` key. In a shard's suffix array, equal windows
are adjacent and have a sufficiently long common prefix; only those in the earliest document are kept. A window
frequent enough to be salted across several shards (``spread``) is at first kept in each of them. The shards' sorted
lists of these windows are then merged by binary search to keep only the globally earliest. All matches are
decided by comparing the actual bytes.

Larger corpora contain more duplication, and the overlapping passages can exceed the size of the texts. Passages are
therefore stored as extents within excerpts, so that overlaps are stored once. They are extracted and searched in
sequential waves, each of which deletes its scratch files before the next starts. No wave reads or shuffles the texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    inline,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from gazelake.llm.arrays import (
    to_binary_array,
    sliding_uint64,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    mix64,
)
from gazelake.llm.corpus import (
    MIB,
    Shards,
    group_round_robin,
    select_id_and_text,
    map_texts,
    row_key,
    workspace,
)
from gazelake.llm.passages import (
    ANCHOR_AGGREGATIONS,
    EXCERPT_SCHEMA,
    AnchorAggregator,
    shared_totals,
)
from gazelake.llm.routing import Routing
from gazelake.llm.suffix_arrays import (
    compute_lcp_array,
    merge_sorted,
    build_suffix_array,
)
from gazelake.llm.totals import with_corpus_totals
from gazelake.scratch import materialize, scratch_scope, session_settings

_ROW_KEYS = ["doc_id", "row_key"]
_SPANS_TYPE = "array<struct<start:long,end:long>>"
_SPAN_SCHEMA = f"doc_id long, row_key long, spans {_SPANS_TYPE}"
_WINDOW_LIST_SCHEMA = "shard int, windows binary"

# A window's location. Origins omit the window bytes, so one task can hold those of _SHARDS_PER_GROUP shards.
_ORIGIN_DTYPE = np.dtype([("doc_id", "<i8"), ("row_key", "<i8"), ("start", "<i8")])
_SHARDS_PER_GROUP = 8

# Per-passage overhead in bytes, excluding the content.
_PASSAGE_BYTES = 64
# Each wave shuffles roughly the total text size or _LEAST_WAVE_SHARDS shards, whichever is larger. Every wave scans
# all excerpts, so the wave count is capped at _MOST_WAVES and the waves grow larger instead.
_LEAST_WAVE_SHARDS, _MOST_WAVES = 256, 8


def remove_repeated_substrings(
    docs: DataFrame, length: int = 50, shard_bytes: int = 4 * MIB, crowd: int = 256
) -> DataFrame:
    """Remove every window of ``length`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start`` and ``end`` byte offsets, and the
    ``remaining`` bytes, which may start or end mid-character. Windows are matched against the original input and
    never cross document boundaries. A passage with more than ``crowd`` occurrences is salted across several shards
    if the occurrences do not fit in one. ``crowd`` and ``shard_bytes`` affect performance only.

    Null text is treated as empty, long texts are not truncated, and repeats within a document are kept. Each input
    row produces one output row. Rows with the same id are not deduplicated against each other, and rows with a null
    id are neither modified nor matched against. Empty input gives empty output. Other columns are ignored.
    """
    if length < 1:
        raise ValueError("a window needs at least one byte")
    texts = select_id_and_text(docs)
    with workspace(docs.sparkSession) as persist_result:
        shards = Shards.of(texts, shard_bytes)
        aggregator = partial(AnchorAggregator, length=length, crowd=crowd)
        excerpts = with_corpus_totals(
            shards,
            aggregator,
            "int",
            ANCHOR_AGGREGATIONS,
            EXCERPT_SCHEMA,
            shared_totals,
        )
        # Compress with zstd, since the excerpts are written while the shuffled texts and anchors are still on disk.
        with session_settings(
            docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
        ):
            excerpts = materialize(excerpts)
        # A suffix array takes about four times as much memory per byte as the other steps.
        search_bytes = max(shard_bytes // 4, 1)
        wave_bytes = max(shards.count, _LEAST_WAVE_SHARDS) * shard_bytes
        wave_spans = []
        for wave, size in _waves(excerpts, length, search_bytes, wave_bytes):
            with scratch_scope() as persist_spans:
                routing = Routing.among(max(1, math.ceil(size / search_bytes)))
                passages = _salt_only_oversized_homes(
                    _explode_passages(wave), search_bytes
                ).drop("size")
                wave_spans.append(
                    persist_spans(_find_repeated_spans(passages, length, routing))
                )
        spans = reduce(DataFrame.union, wave_spans)
        spans = persist_result(
            spans.groupBy(*_ROW_KEYS).agg(flatten(collect_list("spans")).alias("spans"))
        )
    with_spans = texts.select("*", row_key()).join(spans, _ROW_KEYS, "left")
    return map_texts(
        with_spans,
        _remove_spans,
        f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, remaining binary",
    )


def _unsalted_home(home: Column) -> Column:
    """Strip the salt from a ``home`` partition key. Equal windows always have the same unsalted key."""
    return home.bitwiseAND(-(2**32))


def _salt_only_oversized_homes(extents: DataFrame, shard_bytes: int) -> DataFrame:
    """Unsalt every key that fits in one shard, because a cross-shard merge costs a full record per window."""
    base_key = _unsalted_home(col("home"))
    key_sizes = (
        extents.where("spread")
        .groupBy(base_key.alias("overfull"))
        .agg(F.sum("size").alias("load"))
    )
    oversized_keys = materialize(
        key_sizes.where(col("load") > shard_bytes).select("overfull")
    )
    joined = extents.where("spread").join(
        oversized_keys, base_key == col("overfull"), "left"
    )
    needs_salt = col("overfull").isNotNull()
    rekeyed = joined.withColumns(
        {
            "home": when(needs_salt, col("home")).otherwise(base_key),
            "spread": needs_salt,
        }
    )
    return extents.where("NOT spread").unionByName(rekeyed.drop("overfull"))


def _waves(
    excerpts: DataFrame, length: int, shard_bytes: int, wave_bytes: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the excerpts with only each wave's extents, and its passage size in bytes. Equal windows share a wave."""
    extents = excerpts.select(inline("extents"))
    passage_bytes = col("size").cast("long") + _PASSAGE_BYTES
    key_stats = extents.groupBy(
        "spread", when(col("spread"), _unsalted_home(col("home")))
    ).agg(
        F.sum(passage_bytes).alias("weight"),
        F.sum("size").alias("load"),
        F.sum(col("size") - length + 1).alias("windows"),
    )
    is_oversized = col("spread") & (col("load") > shard_bytes)
    record_bytes = when(
        is_oversized, col("windows") * (length + _ORIGIN_DTYPE.itemsize)
    ).otherwise(0)
    shuffle_bytes = key_stats.agg(F.sum(col("weight") + record_bytes)).first()[0] or 1
    n_waves = min(math.ceil(shuffle_bytes / wave_bytes), _MOST_WAVES)

    def assign_wave(home: Column) -> Column:
        return pmod(F.hash(_unsalted_home(home)), lit(n_waves))

    def select_wave(index: int) -> DataFrame:
        return excerpts.withColumn(
            "extents",
            F.filter("extents", lambda extent: assign_wave(extent["home"]) == index),
        )

    for index, size in sorted(
        extents.groupBy(assign_wave(col("home"))).agg(F.sum(passage_bytes)).collect()
    ) or [(0, 0)]:
        yield select_wave(index), size


def _explode_passages(excerpts: DataFrame) -> DataFrame:
    start = col("start") + col("offset")
    content = substring("excerpt", col("offset") + 1, col("size"))
    extents = excerpts.select(*_ROW_KEYS, "start", "excerpt", inline("extents"))
    return extents.select(
        *_ROW_KEYS,
        start.alias("start"),
        content.alias("content"),
        "size",
        "home",
        "spread",
    )


def _find_repeated_spans(
    passages: DataFrame, length: int, routing: Routing
) -> DataFrame:
    merger = _CrossShardMerger(
        routing, length, math.ceil(routing.groups / _SHARDS_PER_GROUP)
    )
    sharded = passages.withColumn(
        "shard", pmod(xxhash64("home"), lit(routing.groups)).cast("int")
    ).drop("home")
    schema = f"{_SPAN_SCHEMA}, {_WINDOW_LIST_SCHEMA}"
    rows = searched = materialize(
        routing.grouped(sharded).applyInArrow(
            lambda shard: _search_shard(shard, merger), schema
        )
    )
    duplicates = []
    for level in range(routing.levels):
        rows = merger.merged(
            rows.dropna(subset="shard").select("shard", "windows"), level
        )
        if level + 1 < routing.levels:
            rows = materialize(rows)
        duplicates.append(rows.dropna(subset="group").select("group", "origins"))
    doc_groups = group_round_robin(
        reduce(DataFrame.union, duplicates), "group", merger.document_groups
    )
    cross_shard_spans = doc_groups.applyInArrow(
        lambda group: _merge_consecutive_windows(group, length), _SPAN_SCHEMA
    )
    return (
        searched.where(col("shard").isNull())
        .select(*cross_shard_spans.columns)
        .union(cross_shard_spans)
    )


@dataclass(frozen=True)
class _CrossShardMerger:
    """Merges the per-shard sorted lists of windows that are salted across several shards."""

    routing: Routing
    length: int
    document_groups: int

    @property
    def record(self) -> np.dtype:
        return np.dtype([("window", f"S{self.length}"), ("origin", _ORIGIN_DTYPE)])

    def lists(self, records: np.ndarray, sender: int, level: int) -> pa.Table:
        """Partition sorted records into sorted lists by a hash of the full window."""
        words = sliding_uint64(records.view(np.uint8))
        hashes = np.zeros(len(records), np.uint64)
        for start in range(0, self.length, 8):
            window_mask = np.uint64(256 ** min(self.length - start, 8) - 1)
            hashes = mix64(hashes + (words[start :: records.itemsize] & window_mask))
        order, offsets, target_shards = self.routing.deal(hashes, sender, level)
        return pa.table(
            {
                "shard": target_shards,
                "windows": to_binary_array(records[order], offsets),
            }
        )

    def merged(self, window_lists: DataFrame, level: int) -> DataFrame:
        """Merge one level and return two kinds of rows: per document ``group``, the ``origins`` of windows that occur
        in an earlier document in another list; and, unless this is the last level, lists of the remaining windows.
        """
        is_last_level = level + 1 == self.routing.levels

        def merge(shard: pa.Table) -> pa.Table:
            runs = [
                np.frombuffer(run, self.record) for run in shard["windows"].to_pylist()
            ]
            merged = merge_sorted(runs, "window")
            is_duplicate = _is_after_first_document(
                merged["origin"]["doc_id"], run_offsets(merged["window"])
            )
            origins = merged["origin"][is_duplicate]
            origins = origins[np.argsort(origins["row_key"] % self.document_groups)]
            group = (origins["row_key"] % self.document_groups).astype(np.int32)
            offsets = run_offsets(group)
            duplicates = pa.table(
                {
                    "group": group[offsets[:-1]],
                    "origins": to_binary_array(origins, offsets),
                }
            )
            pending = self.lists(
                merged[:0] if is_last_level else merged[~is_duplicate],
                shard["shard"][0].as_py(),
                level + 1,
            )
            return pa.concat_tables([duplicates, pending], promote_options="default")

        return self.routing.grouped(window_lists).applyInArrow(
            merge, f"group int, origins binary, {_WINDOW_LIST_SCHEMA}"
        )


def _search_shard(passages: pa.Table, merger: _CrossShardMerger) -> pa.Table:
    """Return two kinds of rows: duplicate spans within the shard, and lists of windows to compare across shards."""
    (data, offsets), length = flatten_bytes(passages["content"]), merger.length
    order = build_suffix_array(data, length)
    window_ids = np.cumsum(compute_lcp_array(data, order, length) < length)
    passage_by_position = segment_ids(np.diff(offsets))
    passage_ids = passage_by_position[order]
    in_bounds = np.flatnonzero(order + length <= offsets[passage_ids + 1])
    order = order[in_bounds]
    passage_ids = passage_ids[in_bounds]
    is_duplicate = _is_after_first_document(
        passages["doc_id"].to_numpy()[passage_ids], run_offsets(window_ids[in_bounds])
    )

    def get_origins(positions: np.ndarray) -> np.ndarray:
        rows = passage_by_position[positions]
        origins = np.rec.fromarrays(
            [passages[name].to_numpy()[rows] for name in _ORIGIN_DTYPE.names],
            _ORIGIN_DTYPE,
        )
        origins["start"] += positions - offsets[rows]
        return origins

    is_duplicate_start = np.zeros(len(data), bool)
    is_duplicate_start[order[is_duplicate]] = True
    positions = np.flatnonzero(is_duplicate_start)
    runs = run_offsets(
        positions - np.arange(len(positions)), passage_by_position[positions]
    )
    spans = _group_spans_by_document(
        get_origins(positions[runs[:-1]]), np.diff(runs) + length - 1
    )

    pending = order[~is_duplicate & passages["spread"].to_numpy()[passage_ids]]
    records = np.empty(len(pending), merger.record)
    records["window"] = (
        sliding_window_view(data, length)[pending].view(f"S{length}").ravel()
    )
    records["origin"] = get_origins(pending)
    return pa.concat_tables(
        [spans, merger.lists(records, passages["shard"][0].as_py(), 0)],
        promote_options="default",
    )


def _merge_consecutive_windows(group: pa.Table, length: int) -> pa.Table:
    """Merge each document's consecutive windows, which hash partitioning separated, back into spans."""
    origins = flatten_bytes(group["origins"])[0].view(_ORIGIN_DTYPE)
    origins = origins[
        np.lexsort([origins[name] for name in reversed(_ORIGIN_DTYPE.names)])
    ]
    runs = run_offsets(
        origins["doc_id"],
        origins["row_key"],
        origins["start"] - np.arange(len(origins)),
    )
    return _group_spans_by_document(origins[runs[:-1]], np.diff(runs) + length - 1)


def _group_spans_by_document(origins: np.ndarray, sizes: np.ndarray) -> pa.Table:
    order = np.lexsort([origins[name] for name in _ROW_KEYS])
    origins, sizes = origins[order], sizes[order]
    runs = run_offsets(origins["doc_id"], origins["row_key"])
    spans = _build_span_lists(origins["start"].copy(), origins["start"] + sizes, runs)
    return pa.table(
        {**{name: origins[name][runs[:-1]] for name in _ROW_KEYS}, "spans": spans}
    )


def _build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )


def _is_after_first_document(doc_ids: np.ndarray, runs: np.ndarray) -> np.ndarray:
    return doc_ids > np.repeat(np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs))


def _remove_spans(marked: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
    """Merge each text's adjacent or overlapping spans and remove them from the text."""
    data, offsets = flatten_bytes(marked["text"])
    spans, span_offsets = flatten_lists(marked["spans"])
    rows = segment_ids(np.diff(span_offsets))
    starts, ends = (
        np.sort(spans.field(name).to_numpy() + offsets[rows])
        for name in ("start", "end")
    )
    runs = run_offsets(rows, np.cumsum(starts > np.roll(ends, 1)))
    rows, starts, ends = rows[runs[:-1]], starts[runs[:-1]], ends[runs[1:] - 1]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    return {
        "doc_id": marked["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": _build_span_lists(
            starts - offsets[rows], ends - offsets[rows], span_offsets
        ),
        "remaining": to_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }
