"""Turn raw documents into packed training sequences using the five stages in ``gazelake.llm.stages``."""

from pyspark.sql import DataFrame, SparkSession

from gazelake.llm import stages
from gazelake.scratch import scratch_scope
from gazelake.sources.tables import read_table

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("exact_dedup", stages.drop_exact_copies),
    ("ngram_jaccard_join", stages.drop_near_copies),
    ("secret_scan", stages.mask_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next stage.

    Each stage documents how it handles malformed rows. An empty input table produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_scope() as materialize_result:
        for _, stage in cleaning_stages:
            with scratch_scope() as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_result(last_stage(spark, docs, sf_dir))
