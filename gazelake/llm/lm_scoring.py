"""Score documents by their likelihood under language models trained on the corpus itself.

The main model is the causal self-attention model in ``attention``, with a word unigram model as a baseline.
Both split texts into words with ASCII letters lowercased, and both train on every document that is not held out.
The corpus is tokenized once into a stored table, which is used to both train and score with the attention model.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit, sqrt, when

from gazelake.llm.arrays import (
    ArrowColumn,
    to_binary_array,
    iter_consecutive_groups,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    iter_chunk_slices,
    concat_ranges,
)
from gazelake.llm.attention import ModelConfig, AttentionModel
from gazelake.llm.corpus import (
    MIB,
    Shards,
    select_id_and_text,
    map_texts,
    broadcast_model,
    workspace,
)
from gazelake.llm.tokenization import BpeTokenizer
from gazelake.llm.totals import with_corpus_totals
from gazelake.llm.words import Words
from gazelake.scratch import new_scratch_folder

# Parameters are summed as fixed-point integers with this scale, so the result is independent of summation order.
_FIXED_POINT_SCALE = 2**16
_VECTOR_BLOCK_SIZE = 512

# More passes would overfit a small corpus, and smaller batches would make the gradient steps mostly noise.
_MOST_READINGS, _SMALLEST_BATCH = 8, 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the attention model: ``epochs`` passes over all texts in batches of ``batch_windows``
    windows, with a learning rate that decays from ``rate`` to zero.

    The model needs about ``least_steps`` steps to learn word spellings. If the corpus yields fewer, it is repeated
    within each epoch, and the batch size is reduced if that is still not enough.
    """

    shape: ModelConfig = ModelConfig()
    epochs: int = 1
    rate: float = 0.03
    batch_windows: int = 256
    shard_bytes: int = 4 * MIB
    least_steps: int = 1000

    def pace(self, num_subwords: int) -> tuple[int, int]:
        """Return the passes per epoch and the batch size in windows for a corpus of ``num_subwords`` subwords."""
        num_windows = num_subwords // self.shape.stride + 1
        num_passes = min(
            self.least_steps * self.batch_windows // num_windows + 1, _MOST_READINGS
        )
        return num_passes, min(
            max(num_passes * num_windows // max(self.least_steps, 1), _SMALLEST_BATCH),
            self.batch_windows,
        )


def score_corpus(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    held_out: Column,
    config: TrainingConfig = TrainingConfig(),
) -> tuple[DataFrame, AttentionModel]:
    """Train both models on the documents that are not ``held_out``, and return all scores and the attention model.

    ``n_tokens`` counts a text's words plus one end-of-text token. ``n_known`` is how many of them occur in the
    training set, which has ``train_tokens`` tokens. ``base_score`` is the unigram log10 probability with add-one
    smoothing, where all out-of-vocabulary words share one extra entry. ``score`` is the log10 probability of the
    text under the attention model.

    Each input row produces one output row and can be trained on, including repeated rows and rows with a null id.
    Empty input gives empty output. A null ``held_out`` is treated as false. If all rows are held out, the model keeps
    its initial parameters. A null or empty text is just the end-of-text token, and long texts are not truncated.
    Identical texts get identical scores. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as persist_result:
        encoded = _encode_and_count(docs, tokenizer, held_out, config.shard_bytes)
        train_shards = Shards(
            encoded.rows.where(~col("held_out")).select("wave", "shard", "ids"),
            encoded.count,
        )
        counts = _count_subwords(train_shards.rows, tokenizer.size)
        model = AttentionModel(counts, config.shape)
        _train(model, train_shards, config, counts)
        return (
            persist_result(
                _with_attention_scores(_with_unigram_scores(encoded.rows), model)
            ),
            model,
        )


def score_texts(
    docs: DataFrame, tokenizer: BpeTokenizer, model: AttentionModel
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for new documents, using a model trained by :func:`score_corpus`.

    Each input row produces one output row, including repeated rows and rows with a null id. Empty input gives empty
    output. A null or empty text is just the end-of-text token, long texts are not truncated, and identical texts get
    identical scores. Subwords unseen in training share one small probability. Other columns are ignored. No shuffle
    is required.
    """
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def score_batch(texts: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
        ids, offsets = _encode_subwords(
            Words.of(texts["text"]), broadcast_tokenizer.value
        )
        return {
            "doc_id": texts["doc_id"],
            "score": model.log10_probabilities(ids, offsets),
        }

    return map_texts(select_id_and_text(docs), score_batch, "doc_id long, score double")


def _encode_subwords(
    words: Words, tokenizer: BpeTokenizer
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each word with a leading space, and return the subword ids and per-text offsets."""
    ids, offsets = tokenizer.encode(
        pc.binary_join_element_wise(b" ", words.vocabulary, b"")
    )
    lengths = np.diff(offsets).take(words.codes)
    ids = ids.astype(np.min_scalar_type(tokenizer.size))[
        concat_ranges(offsets.take(words.codes), lengths)
    ]
    return ids, lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)]


def _unpack_ids(column: ArrowColumn, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column)
    dtype = np.min_scalar_type(end_id)
    return data.view(dtype), offsets // dtype.itemsize


def _encode_and_count(
    docs: DataFrame, tokenizer: BpeTokenizer, held_out: Column, shard_bytes: int
) -> Shards:
    """Store each document's subword ``ids`` along with statistics derived from corpus-wide word counts.

    The table is partitioned by training round (``wave``), so that each round reads only its own shards.
    """
    shards = Shards.of(
        select_id_and_text(docs, coalesce(held_out, lit(False)).alias("held_out")),
        shard_bytes,
    )
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)
    aggregations = {"uses": ("long", np.add), "first_shard": ("int", np.minimum)}
    stats_schema = "words long, known long, log_counts double, vocabulary long"
    schema = f"doc_id long, shard int, row_key long, held_out boolean, {stats_schema}, ids binary"
    encoded = with_corpus_totals(
        shards,
        lambda shard: _WordCountAggregator(shard, broadcast_tokenizer.value),
        "binary",
        aggregations,
        schema,
    )
    encoded = encoded.withColumn("wave", floor(sqrt("shard")))
    folder = new_scratch_folder(docs.sparkSession)
    encoded.sortWithinPartitions("wave", "shard", "row_key").write.partitionBy(
        "wave"
    ).parquet(folder)
    return Shards(
        docs.sparkSession.read.schema(encoded.schema).parquet(folder), shards.count
    )


class _WordCountAggregator:
    """Counts how often each word of a shard occurs in that shard's training texts."""

    def __init__(self, shard: pa.Table, tokenizer: BpeTokenizer) -> None:
        self._shard = shard
        self._number = shard["shard"][0].as_py()
        self._tokenizer = tokenizer
        self._words = Words.of(shard["text"])

    def partials(self) -> tuple[np.ndarray, pa.RecordBatch]:
        is_train = np.repeat(~self._shard["held_out"].to_numpy(), self._words.counts)
        counts = np.bincount(
            self._words.codes[is_train], minlength=len(self._words.vocabulary)
        )
        aggregates = {
            "uses": counts,
            "first_shard": np.full(len(counts), self._number, np.int32),
        }
        return self._words.hashes(), pa.record_batch(
            {"key": self._words.vocabulary, **aggregates}
        )

    def finish(self, totals: Mapping[str, np.ndarray]) -> pa.Table:
        """Return per-document sums. The first row's ``vocabulary`` counts the known words first seen in this shard."""
        row_indices = segment_ids(self._words.counts)
        is_known = totals["uses"] > 0

        def sum_per_document(word_values: np.ndarray, dtype: type) -> np.ndarray:
            return np.bincount(
                row_indices, word_values.take(self._words.codes), self._shard.num_rows
            ).astype(dtype)

        new_word_counts = np.zeros(self._shard.num_rows, np.int64)
        new_word_counts[0] = np.count_nonzero(
            is_known & (totals["first_shard"] == self._number)
        )
        return pa.table(
            {
                **{
                    name: self._shard[name]
                    for name in ("doc_id", "shard", "row_key", "held_out")
                },
                "words": self._words.counts,
                "known": sum_per_document(is_known, np.int64),
                "log_counts": sum_per_document(
                    np.log10(totals["uses"] + 1), np.float64
                ),
                "vocabulary": new_word_counts,
                "ids": to_binary_array(*_encode_subwords(self._words, self._tokenizer)),
            }
        )


def _with_unigram_scores(encoded: DataFrame) -> DataFrame:
    is_train = ~col("held_out")
    totals = encoded.agg(
        count_if(is_train), F.sum(when(is_train, col("words"))), F.sum("vocabulary")
    ).first()
    num_end_tokens, num_words, vocab_size = (total or 0 for total in totals)
    end_token_known = min(num_end_tokens, 1)
    num_tokens = col("words") + 1
    log_denominator = math.log10(
        num_words + num_end_tokens + vocab_size + end_token_known + 1
    )
    return encoded.select(
        *["doc_id", "held_out"],
        num_tokens.alias("n_tokens"),
        (col("known") + end_token_known).alias("n_known"),
        lit(num_words + num_end_tokens).cast("long").alias("train_tokens"),
        (
            col("log_counts")
            + math.log10(num_end_tokens + 1)
            - num_tokens * log_denominator
        ).alias("base_score"),
        "ids",
    )


def _count_subwords(train_df: DataFrame, end_id: int) -> np.ndarray:
    def count_shard(shard: pa.Table) -> np.ndarray:
        return np.append(
            np.bincount(_unpack_ids(shard["ids"], end_id)[0], minlength=end_id),
            shard.num_rows,
        )

    return _sum_shard_vectors(train_df, count_shard, end_id + 1)


def _train(
    model: AttentionModel,
    train_shards: Shards,
    config: TrainingConfig,
    counts: np.ndarray,
) -> None:
    """Train in rounds (waves): shards train model replicas in parallel, and the next wave starts from their average.

    Parameter averaging only works well when replicas start from a trained model, so the waves ramp up through 1, 3,
    5, ... shards. Both the number of waves and their size grow with the square root of the corpus size.
    """
    waves = [*range(math.isqrt(train_shards.count - 1) + 1)] * config.epochs
    (num_passes, batch_size), unknown_id_map = config.pace(
        int(counts.sum())
    ), _map_singletons_to_unknown(counts)
    for wave, rates in zip(
        waves, pairwise(np.linspace(config.rate, 0, len(waves) + 1).tolist())
    ):
        wave_df = train_shards.rows.where(col("wave") == wave)
        model.parameters = _averaged_copies(
            model, wave_df, rates, batch_size, num_passes, unknown_id_map
        )


def _map_singletons_to_unknown(counts: np.ndarray) -> np.ndarray:
    """Map ids that occur exactly once to an unseen id, if one exists, and all others to themselves. New texts have
    about as many unseen subwords as the training set has singletons, so this teaches the model where to expect them.
    """
    ids = np.arange(len(counts), dtype=np.min_scalar_type(len(counts)))
    if not counts[:-1].all():
        ids[:-1][counts[:-1] == 1] = counts[:-1].argmin()
    return ids


def _averaged_copies(
    model: AttentionModel,
    wave_df: DataFrame,
    rates: tuple[float, float],
    batch: int,
    num_passes: int,
    unknown_id_map: np.ndarray,
) -> np.ndarray:
    """Train one model replica per shard and return the average of their parameters, weighted by step count.

    On every second pass over a shard, its ids are remapped through ``unknown_id_map``.
    """

    def train_shard(shard: pa.Table) -> np.ndarray:
        ids, offsets = _unpack_ids(shard["ids"], model.end_id)
        ids = np.concatenate(
            [
                unknown_id_map.take(ids) if pass_index % 2 else ids
                for pass_index in range(num_passes)
            ]
        )
        parameters = model.trained_on(
            ids, lengths_to_offsets(np.tile(np.diff(offsets), num_passes)), rates, batch
        )
        num_steps = 1 + len(ids) // (batch * model.shape.stride)
        return num_steps * np.append(
            np.rint(parameters * _FIXED_POINT_SCALE).astype(np.int64),
            _FIXED_POINT_SCALE,
        )

    totals = _sum_shard_vectors(wave_df, train_shard, len(model.parameters) + 1)
    return (
        (totals[:-1] / totals[-1]).astype(np.float32)
        if totals[-1]
        else model.parameters
    )


def _sum_shard_vectors(
    df: DataFrame, vector_fn: Callable[[pa.Table], np.ndarray], size: int
) -> np.ndarray:
    """Sum one integer vector per shard. Each task pre-aggregates its shards, and partial sums are reduced by block."""
    shape = (math.ceil(size / _VECTOR_BLOCK_SIZE), _VECTOR_BLOCK_SIZE)
    schema = "block long, numbers array<long>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(math.prod(shape), np.int64)
        for shard in iter_consecutive_groups(batches, "shard"):
            total[:size] += vector_fn(shard)
        if total.any():
            blocks = np.arange(shape[0] + 1)
            yield pa.record_batch(
                {
                    "block": blocks[:-1],
                    "numbers": to_list_array(total, blocks * shape[1]),
                }
            )

    def to_matrix(blocks: pa.Table) -> np.ndarray:
        return flatten_lists(blocks["numbers"])[0].to_numpy().reshape(-1, shape[1])

    def merge_partial_sums(block: pa.Table) -> pa.Table:
        return pa.table(
            {"block": block["block"][:1], "numbers": [to_matrix(block).sum(axis=0)]}
        )

    block_sums = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("block")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals[block_sums["block"].to_numpy()] = to_matrix(block_sums)
    return totals.ravel()[:size]


def _with_attention_scores(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(flatten_bytes(batch["ids"])[1], 4 * MIB):
                scores = model.log10_probabilities(
                    *_unpack_ids(batch["ids"][chunk], model.end_id)
                )
                yield batch[chunk].drop_columns("ids").append_column(
                    "score", pa.array(scores)
                )

    return encoded.mapInArrow(
        score_batches,
        f"{encoded.drop('ids').schema.toNullable().toDDL()}, score double",
    )
