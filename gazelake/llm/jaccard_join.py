"""Exact Jaccard similarity self-join over word shingles, using adaptive multi-match prefix filtering.

Shingle frequencies are counted over the whole corpus. Documents with too few shingles that occur elsewhere are
pruned up front, and exact duplicates are represented by their smallest id. The remaining documents are bucketed
into bounded-size *cells* by shared prefix shingles. The documents of two cells that share a prefix shingle form a
*tile*, and tiles are joined in parallel using only the prefixes. Texts are then fetched for candidates with enough
prefix matches, and every link is verified against the full texts.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from gazelake.llm.arrays import iter_consecutive_groups
from gazelake.llm.components import connected_components
from gazelake.llm.corpus import MIB, Shards, select_id_and_text, workspace
from gazelake.llm.shingles import PROFILE_SCHEMA, ShingleAggregator, SimilarityConfig
from gazelake.llm.tiles import (
    LINK_SCHEMA,
    MERGE_SCHEMA,
    SIDE_SCHEMA,
    all_links,
    candidate_rows,
    merged_components,
)
from gazelake.llm.totals import with_corpus_totals
from gazelake.operators.groups import first_row_per_group, join_group_stats, join_salted
from gazelake.scratch import materialize

# Fixed cost per document, in shingles, so that a cell cannot fill up with too many short documents.
_DOCUMENT_OVERHEAD = 64
# Up to this many tiles per document, joining all tiles is cheaper than running within-cell passes first.
_TILE_BUDGET = 8
# Split a tile whose row count exceeds both the average share of this many shuffle partitions and the minimum size.
_PARTITIONS_PER_TILE = 8
_SMALLEST_SPLIT_TILE = 256


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = 4 * MIB,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in each row's connected component.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer words than the shingle
    size is a single shingle. Null texts and texts without words have no shingles and are never linked. Long texts
    are not truncated. The threshold is inclusive. Each input row produces one output row, including repeated rows.
    Rows with a null id are never linked and get a null component. Different texts with the same smallest id are
    treated as linked. Empty input gives empty output. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as persist_result:
        return persist_result(JaccardJoin(docs, similarity, shard_bytes).classes())


class JaccardJoin:
    """Prefix index of a corpus, in which exact duplicates are represented by their smallest id."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        shard_bytes: int = 4 * MIB,
    ) -> None:
        # During verification, a shingle uses far more memory than its raw text.
        self._similarity = similarity
        self._cell_weight = max(shard_bytes // 32, 1)
        shards = Shards.of(select_id_and_text(docs), shard_bytes)
        make_aggregator = partial(ShingleAggregator, similarity=similarity)
        profiles = with_corpus_totals(
            shards,
            make_aggregator,
            "int",
            {"documents": ("int", np.add)},
            PROFILE_SCHEMA,
        )
        self._profiles = materialize(
            profiles.withColumn("digest", unhex(sha2("text", 256)))
        )
        self._indexed = materialize(
            first_row_per_group(
                self._profiles.dropna(subset="digest"), ["digest"], ["doc_id"]
            )
        )
        self._total_weight = self._indexed.agg(F.sum(_document_cost())).first()[0] or 0

    def representatives(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and the ``representative_id`` used for it in :meth:`links`."""
        return self._labelled(self._no_links()).withColumnRenamed(
            "component_id", "representative_id"
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts: ``left_id`` < ``right_id``, ``intersection`` and ``union``.

        A cluster of near-duplicates produces one link per pair. Use :meth:`classes` if only the clusters are needed.
        """
        postings = self._open_postings(self._no_links())
        return self._joined(
            _find_partner_cells(postings, self._cells(postings, seed=0)),
            all_links,
            LINK_SCHEMA,
        )

    def classes(self) -> DataFrame:
        """Return the connected components of the links, without comparing documents that are already connected.

        A very large cluster of near-duplicates spans many cells and a quadratic number of tiles. While there are too
        many tiles, each cell is only self-joined and the cells are reassigned with a new seed. Two such passes connect
        the cluster in linear time. Finally, all tiles that can still link different components are joined.
        """
        components = self._no_links()
        previous_cost = math.inf
        for iteration in itertools.count():
            postings = self._open_postings(components)
            cells = self._cells(postings, seed=iteration)
            cost = cells.agg(F.sum("work")).first()[0] or 0
            if cost <= _TILE_BUDGET * self._total_weight or (
                iteration > 1 and cost > 0.9 * previous_cost
            ):
                break
            within_cell_links = self._joined(cells.withColumn("partner", col("cell")))
            components = connected_components(components.union(within_cell_links))
            previous_cost = cost
        return self._labelled(
            connected_components(
                components.union(self._joined(_find_partner_cells(postings, cells)))
            )
        )

    def _no_links(self) -> DataFrame:
        return self._indexed.select("doc_id", col("doc_id").alias("component")).limit(0)

    def _with_component(self, components: DataFrame) -> DataFrame:
        indexed = self._indexed.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        return indexed.withColumn("component", coalesce("component", "doc_id"))

    def _labelled(self, components: DataFrame) -> DataFrame:
        """Propagate each text's component to its exact duplicates. An unindexed document is its own component."""
        rows = self._profiles.select("doc_id", "n_shingles", "digest")
        labels = self._with_component(components).select(
            "digest", col("component").alias("component_id")
        )
        indexed = join_salted(
            rows.dropna(subset="digest"), labels, ["digest"], ["doc_id"]
        )
        unindexed = rows.where(col("digest").isNull()).withColumn(
            "component_id", col("doc_id")
        )
        return indexed.unionByName(unindexed).drop("digest")

    def _open_postings(self, components: DataFrame) -> DataFrame:
        """Return postings of prefix shingles that span multiple components, each with its ``largest`` component."""
        labelled = self._with_component(components).withColumn(
            "weight", _document_cost()
        )
        postings = labelled.select(
            "doc_id", "component", "weight", explode("prefix").alias("shingle")
        )
        shared_shingles = (
            postings.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(struct("count", "component")).alias("largest"),
                count("*").alias("components"),
            )
            .where("components > 1")
        )
        return materialize(
            join_salted(
                postings, shared_shingles.drop("components"), ["shingle"], ["doc_id"]
            )
        )

    def _cells(self, postings: DataFrame, seed: int) -> DataFrame:
        """Assign each document in ``postings`` a ``cell`` by its ``home``, the largest component sharing a shingle.

        Small groups share a cell, and large ones are salted across several. Members of the home component need not
        be compared with each other, so they are bucketed separately from non-members. ``work`` estimates the shuffle
        cost of self-joining the non-members.
        """
        largest = F.max("largest")
        weight = col("weight")
        is_member = (largest["component"] == col("component")) & (largest["count"] > 1)
        doc_groups = postings.groupBy("doc_id", "component").agg(
            F.max(weight).alias("weight"),
            largest["component"].alias("home"),
            is_member.alias("member"),
        )
        group_keys = ["home", "member"]
        salt_counts = doc_groups.groupBy(*group_keys).agg(
            ceil(F.sum(weight) / self._cell_weight).alias("parts")
        )
        salt = pmod(xxhash64("doc_id", lit(seed)), "parts")
        cell = pmod(
            xxhash64(*group_keys, salt),
            lit(self._total_weight // self._cell_weight + 1),
        )
        cost = when(~col("member"), weight.cast("double") * col("parts"))
        assignments = join_salted(doc_groups, salt_counts, group_keys, ["doc_id"])
        return materialize(
            assignments.select(
                "doc_id", "component", cell.alias("cell"), cost.alias("work")
            )
        )

    def _joined(
        self,
        assignments: DataFrame,
        join_fn: Callable = merged_components,
        schema: str = MERGE_SCHEMA,
    ) -> DataFrame:
        """Join the tiles. ``assignments`` has one row per document and ``partner`` cell, with its own ``cell``."""
        prefixes = self._indexed.drop("digest", "text")
        candidates = materialize(
            self._in_tiles(
                _assign_tile_sides(assignments), prefixes, candidate_rows, SIDE_SCHEMA
            )
        )
        return self._in_tiles(candidates, self._indexed.drop("digest"), join_fn, schema)

    def _in_tiles(
        self, sides: DataFrame, profiles: DataFrame, tile_fn: Callable, schema: str
    ) -> DataFrame:
        """Shuffle each document's profile to its tiles and apply ``tile_fn`` to every tile."""
        similarity = self._similarity

        def process_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in iter_consecutive_groups(batches, "one", "other"):
                yield from tile_fn(tile, similarity)

        documents = join_group_stats(sides, profiles, ["doc_id"]).repartition(
            "one", "other"
        )
        return documents.sortWithinPartitions("one", "other", "side").mapInArrow(
            process_tiles, schema
        )


def _assign_tile_sides(assignments: DataFrame) -> DataFrame:
    """Map each cell assignment to its tile key (``one``, ``other``) and its ``side`` of that tile.

    Tile sizes are counted first, and skewed tiles are split to avoid straggler tasks: both cells are salted into
    parts, and every pair of parts becomes a tile.
    """
    tile_keys = {"one": least("cell", "partner"), "other": greatest("cell", "partner")}
    assignments = materialize(
        assignments.select("doc_id", "component", "cell", "partner")
    ).withColumns(tile_keys)
    num_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_tile_rows = max(
        math.ceil(_PARTITIONS_PER_TILE * assignments.count() / num_partitions),
        _SMALLEST_SPLIT_TILE,
    )
    # Safe to broadcast: there are always fewer skewed tiles than shuffle partitions.
    skewed_tiles = (
        assignments.groupBy(*tile_keys)
        .agg(ceil(count("*") / max_tile_rows).alias("parts"))
        .where("parts > 1")
    )
    num_salts = coalesce("parts", lit(1))
    first_partner = col("partner") * num_partitions
    salted = assignments.join(broadcast(skewed_tiles), list(tile_keys), "left").select(
        *["doc_id", "component"],
        (col("cell") * num_partitions + pmod(F.hash("doc_id"), num_salts)).alias(
            "cell"
        ),
        explode(sequence(first_partner, first_partner + num_salts - 1)).alias(
            "partner"
        ),
    )
    return salted.withColumns(tile_keys | {"side": expr("int(cell > partner)")}).drop(
        "cell", "partner"
    )


def _document_cost() -> Column:
    return col("n_shingles") + _DOCUMENT_OVERHEAD


def _find_partner_cells(postings: DataFrame, cells: DataFrame) -> DataFrame:
    """Pair each document with every ``partner`` cell that has one of its prefix shingles in another component.

    In any such pair of documents, at least one is outside the shingle's largest component, so that component is
    never joined with itself.
    """
    is_outside = (col("component") != col("largest.component")).alias("outside")
    cell_postings = postings.select("doc_id", "shingle", is_outside).join(
        cells, "doc_id"
    )
    # Documents outside the largest component match every cell with the shingle. The rest only match cells that
    # contain such a document.
    outside_join_key = explode(
        array_distinct(array(lit(True), ~bool_or("outside")))
    ).alias("outside")
    partners = cell_postings.groupBy("shingle", col("cell").alias("partner")).agg(
        outside_join_key
    )
    pairs = join_salted(cell_postings, partners, ["shingle", "outside"], ["cell"])
    return pairs.select("doc_id", "component", "cell", "partner").distinct()
