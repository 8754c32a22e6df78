"""Test the sharding and corpus-wide aggregation that higher-level operators depend on."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gazelake.llm import routing, totals
from gazelake.llm.corpus import Shards, select_id_and_text
from gazelake.llm.words import Words
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.plans import get_physical_plan


def test_large_duplicate_group_does_not_skew_shards(spark):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 3 else 0, 30))
        for doc_id in range(3000)
    ]
    shards = Shards.of(select_id_and_text(documents(spark, rows)), 50_000)
    sizes = [size for _, size in shards.rows.groupBy("shard").count().collect()]
    assert len(sizes) == shards.count > 10 and max(sizes) < 1.3 * np.mean(sizes)


@pytest.mark.parametrize(("fan_out", "levels"), [(routing.FAN_OUT, 1), (3, 3)])
def test_totals_are_exact_at_any_tree_depth_and_text_is_shuffled_once(
    spark, monkeypatch, fan_out, levels
):
    class WordCounts:
        def __init__(self, shard):
            self.words = Words.of(shard["text"])

        def partials(self):
            counts = {
                "key": self.words.vocabulary,
                "uses": np.bincount(self.words.codes),
            }
            return self.words.hashes(), pa.record_batch(counts)

        def finish(self, corpus_totals):
            return pa.table(
                {
                    "word": self.words.vocabulary.cast(pa.string()),
                    "uses": corpus_totals["uses"],
                }
            )

    monkeypatch.setattr(routing, "FAN_OUT", fan_out)
    rows = [
        *EDGE_CASE_ROWS[:12],
        *[(doc_id, generate_text(doc_id, 40)) for doc_id in range(200)],
    ]
    shards = Shards.of(select_id_and_text(documents(spark, rows)), 3000)
    aggregations = {"uses": ("long", np.add)}
    counts_df = totals.with_corpus_totals(
        shards, WordCounts, "binary", aggregations, "word string, uses long"
    )
    assert set(map(tuple, counts_df.collect())) == set(
        Counter(w for _, text in rows for w in split_words(text)).items()
    )
    assert len(re.findall("- Exchange", get_physical_plan(counts_df))) == 1 + 2 * levels
