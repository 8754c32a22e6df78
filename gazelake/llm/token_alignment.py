"""Token alignment between two tokenizers over a corpus, for cross-tokenizer distillation.

Token boundaries shared by both tokenizers split a text into *groups*. A *link* is a token of A and a token of B
whose byte ranges overlap. The document frequency of each linked id pair determines the best B id for each A id.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from gazelake.llm.arrays import (
    ArrowColumn,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    iter_chunk_slices,
    run_offsets,
)
from gazelake.llm.corpus import (
    MIB,
    select_id_and_text,
    map_texts,
    broadcast_model,
    workspace,
)
from gazelake.llm.tokenizer_pair import Alignment, TokenizerPair
from gazelake.operators.groups import join_salted
from gazelake.scratch import materialize

_PAIR_KEYS = ["a_id", "b_id"]
_SUMMARY_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
)
_INDEX_COLUMN_TYPES = {
    "block": "long",
    "n_pairs": "long",
    "codes": "binary",
    "uses": "binary",
    "block_pairs": "array<struct<a_id:int,b_id:int,documents:long>>",
}


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each row's ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, and its alignment.

    ``groups`` serializes the ids as ``a1,a2|b1;a3|b2,b3``. Link ``k`` connects the tokens at the zero-based
    positions ``a_links[k]`` in ``a_ids`` and ``b_links[k]`` in ``b_ids``.

    Returns one row per input row, including duplicates and null ids; empty input gives empty output. A text has no
    tokens if it is null or empty, or does not round-trip byte for byte through both tokenizers. There is no length
    limit. Other columns are ignored. No shuffle is needed.
    """
    tokenizers_bc = broadcast_model(docs.sparkSession, tokenizers)

    def align(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        alignment = tokenizers_bc.value.align(batch["text"])
        columns = _summarize_alignment(batch, alignment, tokenizers_bc.value)
        offsets = alignment.link_offsets
        sides = {
            "a": (alignment.a, alignment.overlaps.a_links),
            "b": (alignment.b, alignment.overlaps.b_links),
        }
        for side, (tokens, links) in sides.items():
            relative_links = links - np.repeat(tokens.offsets[:-1], np.diff(offsets))
            columns[f"{side}_ids"] = to_list_array(tokens.ids, tokens.offsets)
            columns[f"{side}_links"] = to_list_array(
                relative_links.astype(np.int32), offsets
            )
        return columns

    array_schema = (
        "a_ids array<int>, a_links array<int>, b_ids array<int>, b_links array<int>"
    )
    return map_texts(
        select_id_and_text(docs), align, f"{_SUMMARY_SCHEMA}, {array_schema}"
    )


@dataclass(frozen=True)
class LinkStatistics:
    """The mapping between the vocabularies (``pairs``) and how well each text agrees with it (``documents``).

    Each (``a_id``, ``b_id``) pair has its document frequency in ``documents``, and ``is_best`` is true if no pair
    with the same ``a_id`` has a higher one. For each document, ``n_best`` counts the links that are best pairs,
    and ``count_sum`` sums the document frequencies over all its links.
    """

    pairs: DataFrame
    documents: DataFrame


def compute_link_statistics(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    *derived_columns: Column,
    block_bytes: int = 2 * MIB,
) -> LinkStatistics:
    """Count linked id pairs across the corpus, and score every document against those counts.

    Each document also gets the four counts from :func:`align_tokens`, plus ``derived_columns`` computed from those
    counts and from ``groups``, which is too large to keep. Edge cases are handled as in that function. A duplicate
    row counts as a separate document, and all pairs tied for the highest count are marked best.

    Texts are tokenized once, without a shuffle, in blocks of ``block_bytes``. Each block dictionary-encodes and
    pre-aggregates its pairs, so a pair is shuffled once per block regardless of its frequency. The corpus-wide
    counts are joined back to the blocks because the pair table can be too large to broadcast.
    """
    with workspace(docs.sparkSession) as persist:
        indexed = materialize(
            _indexed(docs, tokenizers, block_bytes)
            .select("*", *derived_columns)
            .drop("groups")
        )
        block_pairs = indexed.select(
            "block", posexplode("block_pairs").alias("code", "pair")
        )
        block_pairs = block_pairs.select(
            col("block").alias("listed_by"), "code", "pair.*"
        )
        pair_counts = block_pairs.groupBy(_PAIR_KEYS).agg(
            F.sum("documents").alias("documents")
        )
        # Each window partition is bounded by the size of the other vocabulary.
        max_count = F.max("documents").over(Window.partitionBy("a_id"))
        pairs = persist(
            pair_counts.withColumn("is_best", col("documents") == max_count)
        )

        totals = join_salted(
            block_pairs.drop("documents"), pairs, _PAIR_KEYS, ["listed_by"]
        ).drop(*_PAIR_KEYS)
        schema = f"{indexed.drop(*_INDEX_COLUMN_TYPES).schema.toNullable().toDDL()}, n_best long, count_sum long"
        blocks = (
            indexed.drop("block_pairs")
            .groupBy("block")
            .cogroup(totals.groupBy("listed_by"))
        )
        return LinkStatistics(
            pairs, persist(blocks.applyInArrow(_score_against_totals, schema))
        )


def _summarize_alignment(
    batch: pa.RecordBatch, alignment: Alignment, tokenizers: TokenizerPair
) -> dict[str, pa.Array]:
    return {
        "doc_id": batch["doc_id"],
        "n_a": np.diff(alignment.a.offsets),
        "n_b": np.diff(alignment.b.offsets),
        "n_groups": np.diff(alignment.group_offsets),
        "n_links": np.diff(alignment.link_offsets),
        "groups": tokenizers.spelled_groups(alignment),
    }


def _indexed(docs: DataFrame, tokenizers: TokenizerPair, block_bytes: int) -> DataFrame:
    """Return each document's summary and pairs. Block ids are stable only once the result is materialized."""
    tokenizers_bc = broadcast_model(docs.sparkSession, tokenizers)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(flatten_bytes(batch["text"])[1], block_bytes)
        )
        for block_id, texts in enumerate(
            blocks, start=TaskContext.get().partitionId() << 32
        ):
            alignment = tokenizers_bc.value.align(texts["text"])
            block = {"block": np.full(texts.num_rows, block_id, np.int64)}
            yield pa.record_batch(
                _summarize_alignment(texts, alignment, tokenizers_bc.value)
                | block
                | _count_pairs_by_text(alignment)
            )

    schema = ", ".join(
        [
            _SUMMARY_SCHEMA,
            *(f"{name} {data_type}" for name, data_type in _INDEX_COLUMN_TYPES.items()),
        ]
    )
    return select_id_and_text(docs).mapInArrow(index_partition, schema)


def _count_pairs_by_text(alignment: Alignment) -> dict[str, pa.Array]:
    """Encode each text's distinct pairs as ``codes`` into the first row's ``block_pairs``, with counts in ``uses``."""
    _, _, a_links, b_links = alignment.overlaps
    pair_keys = alignment.a.ids.take(a_links).astype(
        np.int64
    ) << 32 | alignment.b.ids.take(b_links)
    encoded = pa.array(pair_keys).dictionary_encode()
    links_per_text = np.diff(alignment.link_offsets)
    text_pair_keys = np.sort(
        segment_ids(links_per_text) << 32 | encoded.indices.to_numpy()
    )
    runs = run_offsets(text_pair_keys)
    distinct = text_pair_keys.take(runs[:-1])
    pairs = encoded.dictionary.to_numpy()
    codes = distinct & 0xFFFFFFFF
    offsets = np.searchsorted(distinct, np.arange(len(links_per_text) + 1) << 32)
    fields = [
        (pairs >> 32).astype(np.int32),
        pairs.astype(np.int32),
        np.bincount(codes, minlength=len(pairs)),
    ]
    first_row_offsets = np.minimum(np.arange(len(offsets)), 1) * len(pairs)
    return {
        "n_pairs": np.diff(offsets),
        "codes": _pack_counts(codes, offsets),
        "uses": _pack_counts(np.diff(runs), offsets),
        "block_pairs": to_list_array(
            pa.StructArray.from_arrays(fields, [*_PAIR_KEYS, "documents"]),
            first_row_offsets,
        ),
    }


def _score_against_totals(block: pa.Table, totals: pa.Table) -> pa.Table:
    offsets = lengths_to_offsets(block["n_pairs"].to_numpy())
    totals = totals.sort_by("code")
    codes, link_counts = (
        _unpack_counts(block[name], offsets[-1]) for name in ("codes", "uses")
    )
    result = block.drop_columns(
        [name for name in _INDEX_COLUMN_TYPES if name in block.column_names]
    )
    for name, source_column in (("n_best", "is_best"), ("count_sum", "documents")):
        prefix_sums = lengths_to_offsets(
            totals[source_column].cast(pa.int64()).to_numpy().take(codes) * link_counts
        )
        result = result.append_column(name, pa.array(np.diff(prefix_sums[offsets])))
    return result


def _pack_counts(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack sequences of counts as binary, using the narrowest integer type that fits the block's maximum."""
    return to_binary_array(
        values.astype(np.min_scalar_type(values.max(initial=0))), offsets
    )


def _unpack_counts(column: ArrowColumn, count: int) -> np.ndarray:
    data, _ = flatten_bytes(column)
    return data.view(f"u{len(data) // count if count else 1}").astype(np.int64)
