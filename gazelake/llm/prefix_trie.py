"""Build a prefix trie over conversations to find shared prefixes and measure the savings from deduplicating them.

Each node is a distinct sequence of leading turns, identified by a 128-bit key: the XOR of the hashes of each turn
and its depth. Unlike a hash chain, this is a running aggregate, so a conversation of any length can be hashed in
parallel chunks. The text is read once and never shuffled. Subtree totals are computed by
``tree_contraction``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from gazelake.functions.numbers import integer_divide
from gazelake.llm.corpus import text_or_empty, workspace
from gazelake.llm.tree_contraction import compute_subtree_sums
from gazelake.operators.groups import join_group_stats, join_salted, split_by_group_size
from gazelake.operators.sequences import with_running_count
from gazelake.scratch import materialize

# Conversations with more turns than this are split across multiple tasks.
CHUNK_TURNS = 50_000

_CHUNK_KEYS = ["conv_id", "chunk"]
_HASH_HALVES = ("high", "low")
_NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
]


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie. ``nodes`` has one row per node; ``endings`` maps each ``conv_id`` to its final ``prefix``.

    A node is keyed by ``prefix`` and represents the first ``depth`` turns shared by ``n_convs`` conversations.
    ``conv_id`` is their minimum id, and ``parent_conv_id`` is that of the parent node. ``n_children`` counts the
    node's children, and ``n_leaves`` the leaves in its subtree, which includes the node itself. ``saved_bytes`` is
    the duplicate text that need not be stored or processed again: the size of each node's last turn times
    ``n_convs - 1``, summed over the subtree. The root has depth 0, has no text and covers all conversations.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, conversations: DataFrame) -> DataFrame:
        """Return the deduplicated corpus: each non-root node with the ``role`` and ``text`` of its last turn."""
        turns = (
            normalize_turns(conversations)
            .select("conv_id", _turn_digest(), "role", "text")
            .distinct()
        )
        return join_group_stats(self.nodes, turns, ["conv_id", "turn_digest"])


def build_trie(
    conversations: DataFrame,
    all_ids: DataFrame | None = None,
    chunk_turns: int = CHUNK_TURNS,
) -> PrefixTrie:
    """Build the trie from a table with one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.

    A ``conv_id`` found only in ``all_ids`` is an empty conversation that ends at the root. Turns are ordered by
    ``turn``, nulls first, and gaps in the numbering are ignored. Ties are broken by the SHA-256 of role and text,
    and duplicate rows count as separate turns. A null role or text is treated as empty, and text is never truncated.
    Rows with a null ``conv_id`` are dropped. If there are no conversations, the trie has no root. Other columns
    are ignored.
    """
    with workspace(conversations.sparkSession) as persist_result:
        size = octet_length("text").cast("long").alias("size")
        turns = materialize(
            normalize_turns(conversations).select(
                "conv_id", "turn", _turn_digest(), size
            )
        )
        visits = materialize(
            _build_node_visits(
                *_number_turns_by_length(turns, ["turn_digest"], chunk_turns)
            )
        )
        visits = visits.unionByName(
            _build_root_visits(visits, all_ids), allowMissingColumns=True
        )
        node_metrics = {
            "n_leaves": (col("n_children") == 0).cast("long"),
            "saved_bytes": (col("n_convs") - 1) * col("size"),
        }
        nodes = compute_subtree_sums(_build_nodes(visits), node_metrics).select(
            *_NODE_COLUMNS, "prefix", "turn_digest"
        )
        return PrefixTrie(
            persist_result(nodes),
            persist_result(visits.where("is_last").select("conv_id", "prefix")),
        )


def normalize_turns(conversations: DataFrame) -> DataFrame:
    """Cast the turn columns, replace null ``role`` and ``text`` with empty strings, and drop null ``conv_id`` rows."""
    return conversations.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    ).dropna(subset="conv_id")


def with_turn_depth(
    turns: DataFrame, tiebreakers: Sequence[str], chunk_turns: int = CHUNK_TURNS
) -> DataFrame:
    """Add ``depth`` (1-based position in the conversation), ``is_last`` and ``chunk`` (non-decreasing in depth)."""
    short_df, long_df = _number_turns_by_length(turns, tiebreakers, chunk_turns)
    return short_df if long_df is None else short_df.unionByName(long_df)


def _number_turns_by_length(
    turns: DataFrame, tiebreakers: Sequence[str], chunk_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the :func:`with_turn_depth` result separately for single-chunk conversations, which need one shuffle
    and no join, and for longer conversations (``None`` if there are none)."""
    order_cols = ["turn", *tiebreakers]
    depth = col("preceding") + 1
    short_df, long_df = split_by_group_size(turns, ["conv_id"], chunk_turns)
    turn_window = Window.partitionBy("conv_id").orderBy(*order_cols)
    short_df = short_df.withColumns(
        {
            "chunk": lit(0).cast("long"),
            "depth": row_number().over(turn_window).cast("long"),
            "is_last": lead("conv_id").over(turn_window).isNull(),
        }
    )
    if long_df is None:
        return short_df, None
    numbered_df = with_running_count(
        _split_into_chunks(long_df, order_cols, chunk_turns), ["conv_id"], order_cols
    )
    return short_df, numbered_df.withColumns(
        {"depth": depth, "is_last": depth == col("total")}
    ).drop("preceding", "total")


def _split_into_chunks(
    long_df: DataFrame, order_cols: Sequence[str], chunk_turns: int
) -> DataFrame:
    """Split each conversation into chunks of at most ``chunk_turns`` consecutive turns.

    Chunks are based on row position after a distributed sort, because turn numbers may be sparse, tied or null.
    """
    # Generated ids are stable only once materialized. ``serial`` lets the sort split duplicates across partitions.
    sorted_df = materialize(
        long_df.withColumn("serial", monotonically_increasing_id())
    ).sort("conv_id", *order_cols, "serial")
    chunk = integer_divide(monotonically_increasing_id(), chunk_turns)
    return materialize(sorted_df.withColumn("chunk", chunk).drop("serial"))


def _turn_digest() -> Column:
    """Hash role and text with SHA-256, length-prefixing the role so the boundary between them is unambiguous."""
    hash_input = concat_ws(":", octet_length("role"), "role", "text")
    return unhex(sha2(hash_input, 256)).alias("turn_digest")


def _build_node_visits(short_df: DataFrame, long_df: DataFrame | None) -> DataFrame:
    """Return each turn with its node's ``prefix`` and the parent node's ``parent_prefix``."""
    hashes = {
        half: xxhash64(lit(half), "depth", "turn_digest") for half in _HASH_HALVES
    }
    visits = _with_prefixes(
        short_df.withColumns(
            hashes | {f"carried_{half}": lit(0) for half in _HASH_HALVES}
        )
    )
    return (
        visits
        if long_df is None
        else visits.union(
            _with_prefixes(_with_chunk_start_hashes(long_df.withColumns(hashes)))
        )
    )


def _with_chunk_start_hashes(hashed_df: DataFrame) -> DataFrame:
    """Add the value of each half of the prefix hash at the start of the turn's chunk."""
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_start_hashes = (
        hashed_df.groupBy(_CHUNK_KEYS)
        .agg(*[bit_xor(half).alias(half) for half in _HASH_HALVES])
        .select(
            *_CHUNK_KEYS,
            *[
                bit_xor(half).over(preceding_window).alias(f"carried_{half}")
                for half in _HASH_HALVES
            ],
        )
    )
    return hashed_df.join(chunk_start_hashes.fillna(0), _CHUNK_KEYS)


def _with_prefixes(hashed_df: DataFrame) -> DataFrame:
    running_window = (
        Window.partitionBy(_CHUNK_KEYS)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix = [
        bit_xor(half)
        .over(running_window)
        .bitwiseXOR(col(f"carried_{half}"))
        .alias(half)
        for half in _HASH_HALVES
    ]
    parent_prefix = [
        col(f"prefix.{half}").bitwiseXOR(col(half)).alias(half) for half in _HASH_HALVES
    ]
    return (
        hashed_df.withColumn("prefix", struct(*prefix))
        .withColumn("parent_prefix", struct(*parent_prefix))
        .select(
            "conv_id",
            "depth",
            "is_last",
            "prefix",
            "parent_prefix",
            "turn_digest",
            "size",
        )
    )


def _build_root_visits(visits: DataFrame, all_ids: DataFrame | None) -> DataFrame:
    """Return one root visit per conversation, with ``is_last`` set for conversations that have no turns."""
    root_visits = visits.where("depth = 1").select(
        "conv_id", lit(False).alias("is_last")
    )
    if all_ids is not None:
        distinct_ids = all_ids.select(col("conv_id").cast("long")).dropna().distinct()
        root_visits = root_visits.union(
            distinct_ids.join(root_visits, "conv_id", "left_anti").withColumn(
                "is_last", lit(True)
            )
        )
    zero = lit(0).cast("long")
    return root_visits.withColumns(
        {"depth": zero, "prefix": struct(*[zero.alias(half) for half in _HASH_HALVES])}
    )


def _build_nodes(visits: DataFrame) -> DataFrame:
    """Return one row per distinct prefix, with a surrogate key in ``node`` and the parent's key in ``parent``."""
    grouped_visits = visits.groupBy(
        "prefix", "parent_prefix", "depth", "turn_digest", "size"
    )
    nodes = grouped_visits.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    # Generated ids are stable only once materialized.
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    parents = nodes.select("prefix", "node", "conv_id").toDF(
        "parent_prefix", "parent", "parent_conv_id"
    )
    return materialize(
        join_salted(nodes, parents, ["parent_prefix"], ["node"], "left").drop(
            "parent_prefix"
        )
    )
