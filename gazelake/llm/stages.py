"""Pipeline stages that transform raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory containing the tables.
All stages except the last return ``DOCUMENT_COLUMNS`` and drop any other columns, regardless of name. Nulls in
``lang``, ``source`` and ``n_chars`` pass through, null text is treated as empty, text length is unlimited, and
empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from gazelake.llm.exact_dedup import StreamingDeduplicator
from gazelake.llm.jaccard_join import cluster_near_duplicates
from gazelake.llm.locators import ensure_parquet_source, locator, select_by_locators
from gazelake.llm.queries import END_ID, load_default_scanner, load_default_tokenizer
from gazelake.llm.secret_scan import redact_secrets
from gazelake.llm.shingles import SimilarityConfig
from gazelake.llm.site_quality import classify_quality
from gazelake.llm.tiered_packing import pack_in_tiers
from gazelake.scratch import new_scratch_folder
from gazelake.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the ``labels`` table in ``sf_dir``.

    Duplicate rows get the same prediction, and rows with a null id are scored normally. A score of exactly 0.5
    passes, so all rows are kept when there are no labels.
    """
    source_df = spark.read.parquet(ensure_parquet_source(docs))
    labels = read_table(spark, sf_dir, "labels")
    scored = classify_quality(
        source_df, labels, host=col("source"), path=col("lang"), key=locator(source_df)
    )
    return select_by_locators(
        source_df, scored.where("kept").withColumnRenamed("row_key", "locator")
    ).select(*DOCUMENT_COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null ids rank lowest, and ties keep a single row."""
    deduplicator = StreamingDeduplicator(
        spark, ensure_parquet_source(docs), new_scratch_folder(spark)
    )
    return deduplicator.catch_up().survivors().select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows that share an id are kept or dropped together. Rows with a null id or no words are not clustered and are kept.
    """
    source_df = spark.read.parquet(ensure_parquet_source(docs))
    dups = cluster_near_duplicates(
        source_df, SimilarityConfig(words=5, threshold=0.8)
    ).where("doc_id != component_id")
    retained = source_df.select("doc_id", locator(source_df)).join(
        dups, "doc_id", "left_anti"
    )
    return select_by_locators(source_df, retained).select(*DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with ``[REDACTED]`` and recompute ``n_chars`` from the text. No rows are dropped."""
    redacted = redact_secrets(docs.select(*DOCUMENT_COLUMNS), load_default_scanner())
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null ids, and return each piece with its position and ``token_ids``."""
    return pack_in_tiers(docs, load_default_tokenizer(), END_ID)
