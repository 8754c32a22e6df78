"""Collect a bounded sample of labelled documents for training the quality models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

MAX_LABELLED = 50_000


def collect_labelled_sample(
    statistics: DataFrame, labels: DataFrame, features: Sequence[str], limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and binary labels of at most ``limit`` labelled rows, in a deterministic random order.

    ``labels`` has ``doc_id`` and ``quality``, where 0 marks a bad document. The returned label is true for good
    documents. Labels with a null in either column are ignored. If a document has several labels, the lowest is used.
    """
    binary_labels = (
        labels.groupBy("doc_id")
        .agg((F.min(col("quality").cast("int")) > 0).alias("good"))
        .dropna()
    )
    labelled = statistics.join(binary_labels, "doc_id")
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    # Downsample first to bound the total rows sent by all tasks; the limit alone only bounds each task's output.
    fraction = (1.1 * limit + 100) / max(labelled.count(), 1)
    sample = (
        labelled.where(sample_key < fraction)
        .orderBy(sample_key, *features)
        .limit(limit)
    )
    rows = np.array(sample.select("good", *features).collect(), float).reshape(
        -1, 1 + len(features)
    )
    return rows[:, 1:], rows[:, 0] > 0
