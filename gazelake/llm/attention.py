"""A causal self-attention language model over subword ids, with its gradients, in NumPy.

A single attention head attends over a window of token ids, followed by a feed-forward layer. The next token is
predicted with a two-level hierarchical softmax: first its class, then the token within that class (Goodman, "Classes
for Fast Maximum Entropy Training", 2001). Both levels are conditioned on the context, and their product is normalized
over the whole vocabulary.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gazelake.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)

# Logits are scaled to base 2, because exp2 is faster than exp, and bounded to stay within float32 range.
_BITS, _MOST_BITS = math.log2(math.e), 58.0
_WARMUP_STEPS = 20

# A block of this many parameters fits in the CPU cache along with its gradient and both Adam moments.
_PARAMETERS_PER_BLOCK = 2**15

# BLAS multiplies up to about this many narrow rows directly. Above that, it first makes a packed copy.
_ROWS_PER_MATMUL = 1500

# Scoring sorts this many batches by class at once, so that each per-class call covers many positions.
_BATCHES_PER_SORT = 16


@dataclass(frozen=True)
class ModelConfig:
    """The model's dimensions.

    A window holds ``context`` token ids. Its first ``overlap`` positions repeat the end of the previous window and only
    serve as context. ``width`` is the embedding dimension, and ``units`` is the size of the feed-forward layer.
    """

    context: int = 16
    overlap: int = 4
    width: int = 16
    units: int = 16

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context:
            raise ValueError("the overlap must be shorter than the context")
        if self.width < 2 or self.width % 2:
            raise ValueError("the width must be even")

    @property
    def stride(self) -> int:
        return self.context - self.overlap


class Vocabulary:
    """Maps token ids to embedding *rows*: one per id seen in training, by descending count, and one for all unseen ids.

    Adjacent rows are grouped into classes with equal sums of square-root frequencies. With the number of classes equal
    to the total of those square roots, this minimizes the cost of the hierarchical softmax.
    """

    def __init__(self, counts: np.ndarray) -> None:
        seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        num_unseen = len(counts) - len(seen_ids)
        self.ids_per_row = np.array(
            [1] * len(seen_ids) + [num_unseen] * bool(num_unseen)
        )
        self.row_of = np.full(
            len(counts), len(seen_ids), np.min_scalar_type(len(counts))
        )
        self.row_of[seen_ids] = np.arange(len(seen_ids))
        row_counts = np.append(counts[seen_ids], 1)[: len(self.ids_per_row)]
        self.frequencies = row_counts / row_counts.sum()
        sqrt_freqs = np.sqrt(self.frequencies)
        self.class_offsets = run_offsets(np.floor(np.cumsum(sqrt_freqs) - sqrt_freqs))
        self.class_of = segment_ids(np.diff(self.class_offsets)).astype(
            np.min_scalar_type(len(self.class_offsets))
        )


class Weights(NamedTuple):
    """Views into one flat vector, so that all parameters can be updated or averaged in a single operation.

    The last columns of ``to_class`` and ``to_row`` are biases.
    """

    embedding: np.ndarray
    position: np.ndarray
    query: np.ndarray
    key: np.ndarray
    distance: np.ndarray
    value: np.ndarray
    expand: np.ndarray
    contract: np.ndarray
    to_class: np.ndarray
    to_row: np.ndarray


class WindowBatch(NamedTuple):
    """A batch of windows: input rows, target rows, a mask of the non-padding targets, and each window's text index."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray
    text: np.ndarray


class _Activations(NamedTuple):
    read: np.ndarray
    read_across: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    attended: np.ndarray
    active: np.ndarray
    hidden: np.ndarray


class AttentionModel:
    """A language model over the token ids that index ``counts``. The last id marks the start and end of every text.

    It is initialized close to the unigram model of those counts.
    """

    def __init__(self, counts: np.ndarray, config: ModelConfig, seed: int = 0) -> None:
        self.shape = config
        self.end_id = len(counts) - 1
        self.vocabulary = Vocabulary(counts)
        frequencies = self.vocabulary.frequencies
        class_of = self.vocabulary.class_of
        class_frequencies = np.bincount(class_of, frequencies)
        width = config.width
        vocab_shape = (len(frequencies), width)
        proj_shape = (width, width)
        self._shapes = [
            vocab_shape,
            (config.context, width),
            proj_shape,
            proj_shape,
            (config.context,),
            proj_shape,
        ]
        self._shapes += [
            (width, config.units),
            (config.units, width),
            (len(class_frequencies), width),
            vocab_shape,
        ]
        self._borders = lengths_to_offsets(list(map(math.prod, self._shapes))).tolist()
        self.parameters = (
            np.random.default_rng(seed)
            .normal(0, 0.1, self._borders[-1])
            .astype(np.float32)
        )
        weights = self.weights()
        weights.distance[:] = -np.log1p(np.arange(config.context))
        weights.to_class[:, -1] = np.log(class_frequencies)
        weights.to_row[:, -1] = np.log(frequencies / class_frequencies[class_of])
        distances = np.arange(config.overlap, config.context)[:, None] - np.arange(
            config.context
        )
        self._visible = distances >= 0
        self._distances = np.maximum(distances, 0)
        self._veil = np.where(self._visible, 0, -np.inf).astype(np.float32)
        self._embedding_pairs = np.arange(weights.embedding.size // 2).reshape(
            len(frequencies), -1
        )

    def weights(self, parameters: np.ndarray | None = None) -> Weights:
        flat = self.parameters if parameters is None else parameters
        layout = zip(pairwise(self._borders), self._shapes)
        return Weights(
            *[flat[start:end].reshape(shape) for (start, end), shape in layout]
        )

    def log10_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray, batch_windows: int = 256
    ) -> np.ndarray:
        """Return each text's log10 probability, including its end token. Each id is predicted in exactly one window."""
        weights = self.weights()
        totals = np.zeros(len(offsets) - 1)
        predictor = _Predictor(weights, self.vocabulary)
        stride = self.shape.stride
        for windows in self.windows(ids, offsets, batch_windows * _BATCHES_PER_SORT):
            hidden = np.empty((windows.counted.size, self.shape.width), np.float32)
            for start, end in pairwise(
                [*range(0, len(windows.text), batch_windows), len(windows.text)]
            ):
                hidden[start * stride : end * stride] = self._forward(
                    windows.inputs[start:end], weights
                ).hidden
            (order, targets, class_offsets), log_probs = self._by_class(
                windows
            ), np.zeros(len(hidden))
            for class_id, (start, end) in enumerate(pairwise(class_offsets.tolist())):
                for span in _pieces(start, end):
                    log_probs[order[span]] = predictor.log10(
                        hidden.take(order[span], axis=0), class_id, targets[span]
                    )
            np.add.at(
                totals,
                windows.text,
                _row_sums(log_probs.reshape(windows.counted.shape)),
            )
        return totals

    def trained_on(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        rates: tuple[float, float],
        batch_windows: int,
    ) -> np.ndarray:
        """Return the parameters after one epoch of Adam over the shuffled windows of the texts.

        The learning rate is interpolated linearly from ``rates[0]`` to ``rates[1]``.
        """
        # An unpickled array has its own dtype object, which makes ``ufunc.at`` twenty times slower.
        parameters = self.parameters.copy().view(np.float32)
        embedding = self.weights(parameters).embedding
        row_of = self.vocabulary.row_of
        # Embeddings that these texts never use have no gradient. Move them to the front so the optimizer can skip them.
        is_used = np.zeros(len(embedding), bool)
        is_used[row_of[np.append(np.flatnonzero(np.bincount(ids)), self.end_id)]] = True
        order = is_used.argsort(kind="stable")
        embedding[:], inverse_order = embedding[order], order.argsort()
        gradient, exp_avg, exp_avg_sq = np.zeros((3, len(parameters)), np.float32)
        weights = self.weights(parameters)
        grads = self.weights(gradient)
        blocks = [
            [
                vector[start : start + _PARAMETERS_PER_BLOCK]
                for vector in (parameters, gradient, exp_avg, exp_avg_sq)
            ]
            for start in range(
                np.count_nonzero(~is_used) * self.shape.width,
                len(parameters),
                _PARAMETERS_PER_BLOCK,
            )
        ]
        num_steps = math.ceil(
            (np.diff(offsets) // self.shape.stride + 1).sum() / batch_windows
        )
        batches = self.windows(ids, offsets, batch_windows, shuffled=True)
        for step, (rate, windows) in enumerate(
            zip(np.linspace(*rates, num_steps, False).tolist(), batches), 1
        ):
            self._fill_gradient(
                windows._replace(inputs=inverse_order.take(windows.inputs)),
                weights,
                grads,
            )
            step_size = (
                rate
                * min(1, step / _WARMUP_STEPS)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for block in blocks:
                _adam_step(*block, step_size)
        embedding[:] = embedding[inverse_order]
        return parameters

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray, batch: int, shuffled: bool = False
    ) -> Iterator[WindowBatch]:
        """Yield the windows of all texts in batches. No window crosses a text boundary."""
        stride = self.shape.stride
        left_pad = self.shape.overlap + 1
        row_of = self.vocabulary.row_of
        lengths = np.diff(offsets)
        window_counts = lengths // stride + 1
        starts = lengths_to_offsets(left_pad + window_counts * stride)
        padded = np.full(starts[-1], row_of[self.end_id])
        for start, rows in zip(
            starts + left_pad, np.split(row_of.take(ids), offsets[1:-1])
        ):
            padded[start : start + len(rows)] = rows
        order = (
            np.random.default_rng(0).permutation(window_counts.sum())
            if shuffled
            else slice(None)
        )
        text_ids = segment_ids(window_counts)[order]
        window_starts = concat_ranges(0, window_counts)[order] * stride
        spans = sliding_window_view(padded, left_pad + stride)[
            starts[text_ids] + window_starts
        ]
        mask = np.tri(stride, dtype=bool).take(
            lengths[text_ids] - window_starts, axis=0, mode="clip"
        )
        for chunk in (
            slice(first, first + batch) for first in range(0, len(text_ids), batch)
        ):
            yield WindowBatch(
                spans[chunk, :-1].astype(np.intp),
                spans[chunk, left_pad:],
                mask[chunk],
                text_ids[chunk],
            )

    def gradient(self, windows: WindowBatch, parameters: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood (natural log) of the non-padding targets."""
        gradient = np.zeros_like(parameters)
        self._fill_gradient(windows, self.weights(parameters), self.weights(gradient))
        return gradient

    def _fill_gradient(
        self, windows: WindowBatch, weights: Weights, grads: Weights
    ) -> None:
        """Backpropagate into ``grads``, which must be zeroed. Results reuse finished buffers still in the CPU cache."""
        activations = self._forward(windows.inputs, weights)
        width = self.shape.width
        (
            embedded,
            embedded_t,
            query_inputs,
            queries,
            attention,
            context,
            attended,
            relu_out,
            hidden,
        ) = activations
        d_hidden = self._prediction_gradient(windows, hidden, weights, grads)

        d_relu = d_hidden @ weights.contract.T.copy()
        d_relu *= relu_out > 0
        grads.expand[:], grads.contract[:] = attended.T @ d_relu, relu_out.T @ d_hidden
        d_attended = np.matmul(d_relu, weights.expand.T.copy(), out=attended)
        d_attended += d_hidden

        d_context = np.matmul(d_attended, weights.value.T.copy(), out=d_hidden).reshape(
            queries.shape
        )
        grads.value[:] = context.T @ d_attended
        context *= d_context.reshape(context.shape)
        d_scores = d_context @ embedded_t
        d_scores -= _broadcast_rows(_row_sums(context), d_scores.shape)
        d_scores *= attention
        np.add.at(grads.distance, self._distances.ravel(), d_scores.sum(axis=0).ravel())
        d_embedded = np.matmul(
            attention.transpose(0, 2, 1),
            d_context,
            out=embedded_t.reshape(embedded.shape),
        )
        d_queries = np.matmul(d_scores, embedded, out=d_context).reshape(-1, width)
        d_embedded += np.matmul(d_scores.transpose(0, 2, 1), queries, out=embedded)
        d_query_key = query_inputs.T @ d_queries * width**-0.5
        d_query_inputs = np.matmul(
            d_queries, weights.key @ weights.query.T * width**-0.5, out=query_inputs
        )
        d_query_inputs += d_attended
        d_embedded[:, self.shape.overlap :] += d_query_inputs.reshape(queries.shape)

        # View adjacent floats as one complex number to halve the number of scatter-adds.
        pair_indices = (
            self._embedding_pairs.take(windows.inputs, axis=0).ravel().view(np.intp)
        )
        np.add.at(
            grads.embedding.ravel().view(np.complex64),
            pair_indices,
            d_embedded.ravel().view(np.complex64),
        )
        grads.position[:] = d_embedded.sum(axis=0)
        grads.query[:], grads.key[:] = (
            d_query_key @ weights.key,
            d_query_key.T @ weights.query,
        )

    def _forward(self, inputs: np.ndarray, weights: Weights) -> _Activations:
        """Run the forward pass. The key and value projections are applied to the queries and context vectors, because
        there are fewer of those than inputs."""
        width = self.shape.width
        embedded = weights.embedding.take(inputs, axis=0)
        embedded += weights.position
        embedded_t = embedded.transpose(0, 2, 1).copy()
        query_inputs = embedded[:, self.shape.overlap :].copy().reshape(-1, width)
        queries = (
            query_inputs @ (weights.query @ weights.key.T * width**-0.5)
        ).reshape(len(inputs), -1, width)
        attention = (queries * _BITS) @ embedded_t
        _softmax_numerators(
            attention,
            lambda: _broadcast_rows(
                _row_maxima(attention + self._veil), attention.shape
            ),
        )
        attention *= np.exp(weights.distance).take(self._distances) * self._visible
        attention *= _broadcast_rows(1 / _row_sums(attention), attention.shape)
        context = (attention @ embedded).reshape(-1, width)
        attended = context @ weights.value
        attended += query_inputs
        relu_out = attended @ weights.expand
        relu_out.clip(0, np.inf, out=relu_out)
        hidden = relu_out @ weights.contract
        hidden += attended
        hidden[:, -1] = 1
        return _Activations(
            embedded,
            embedded_t,
            query_inputs,
            queries,
            attention,
            context,
            attended,
            relu_out,
            hidden,
        )

    def _by_class(
        self, windows: WindowBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-padding positions sorted by target class, their targets, and the offset of each class."""
        positions = np.flatnonzero(windows.counted)
        targets = windows.targets.take(positions).astype(np.intp)
        classes = self.vocabulary.class_of.take(targets)
        order = classes.argsort(kind="stable")
        offsets = classes.searchsorted(
            np.arange(len(self.vocabulary.class_offsets)), sorter=order
        )
        return positions.take(order), targets.take(order), offsets

    def _prediction_gradient(
        self, windows: WindowBatch, hidden: np.ndarray, weights: Weights, grads: Weights
    ) -> np.ndarray:
        """Write the gradients of both softmax levels to ``grads``, and return the gradient of ``hidden``."""
        order, targets, offsets = self._by_class(windows)
        sorted_hidden = hidden.take(order, axis=0)
        sizes = offsets[1:] - offsets[:-1]
        class_softmax = _Softmax(
            np.array([len(targets)]), np.array([0, len(sizes)]), segment_ids(sizes)
        )
        row_softmax = _Softmax(sizes, self.vocabulary.class_offsets, targets)
        # The extra last row is the zero gradient for padding positions.
        d_sorted = np.empty((len(order) + 1, hidden.shape[1]), np.float32)
        inverse = np.full(len(hidden), len(order))
        d_class = class_softmax.gradient(
            sorted_hidden, weights.to_class, grads.to_class
        )
        np.add(
            d_class,
            row_softmax.gradient(sorted_hidden, weights.to_row, grads.to_row),
            out=d_sorted[:-1],
        )
        d_sorted[-1], d_sorted[:, -1], inverse[order] = 0, 0, np.arange(len(order))
        return d_sorted.take(inverse, axis=0)


class _Predictor:
    """Both softmax levels stacked in one matrix, for scoring. Positions are columns, so sums run along long rows."""

    def __init__(self, weights: Weights, vocabulary: Vocabulary) -> None:
        self._first_rows = vocabulary.class_offsets[:-1]
        self._shares = 1 / vocabulary.ids_per_row
        rows_by_class = np.split(weights.to_row, self._first_rows[1:])
        self._outputs = [
            np.vstack([weights.to_class, rows]) * _BITS for rows in rows_by_class
        ]

    def log10(
        self, hidden: np.ndarray, class_id: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each position's target. All targets must be rows of class ``class_id``."""
        all_scores = self._outputs[class_id] @ hidden.T
        num_classes = len(self._first_rows)
        class_scores, row_scores = levels = (
            all_scores[:num_classes],
            all_scores[num_classes:],
        )
        for scores in levels:
            _softmax_numerators(scores, partial(scores.max, axis=0))
        target_indices = (targets - self._first_rows[class_id]) * len(
            targets
        ) + np.arange(len(targets))
        probabilities = self._shares.take(targets)
        for target_scores, scores in zip(
            (class_scores[class_id], row_scores.take(target_indices)), levels
        ):
            probabilities *= target_scores / (
                np.ones(len(scores), scores.dtype) @ scores
            )
        return np.log10(probabilities)


class _Softmax:
    """One level of the hierarchical softmax, for training. Positions are grouped by ``sizes``, and each group predicts
    its ``targets`` within its own range of output rows. The score matrices of all groups share one flat buffer.
    """

    def __init__(
        self, sizes: np.ndarray, row_offsets: np.ndarray, targets: np.ndarray
    ) -> None:
        widths = row_offsets[1:] - row_offsets[:-1]
        ends = sizes.cumsum()
        flat_ends = (sizes * widths).cumsum()
        self._widths = widths.repeat(sizes)
        self._starts = np.arange(len(targets)) * self._widths + (
            flat_ends - ends * widths
        ).repeat(sizes)
        self._chosen = self._starts + targets - row_offsets[:-1].repeat(sizes)
        self._odds = np.empty(flat_ends[-1], np.float32)
        spans = zip(
            pairwise([0, *ends.tolist()]),
            pairwise(row_offsets.tolist()),
            pairwise([0, *flat_ends.tolist()]),
        )
        self._groups = [
            (
                slice(start, end),
                slice(*rows),
                self._odds[flat_start:flat_end].reshape(end - start, -1),
            )
            for (start, end), rows, (flat_start, flat_end) in spans
            if end > start
        ]

    def gradient(
        self, hidden: np.ndarray, output: np.ndarray, d_output: np.ndarray
    ) -> np.ndarray:
        """Write the mean-loss gradient of ``output`` to ``d_output``, and return the gradient of ``hidden``."""
        denominators = self._fill(hidden, output)
        np.subtract.at(self._odds, self._chosen, denominators)
        scale = _broadcast_rows(1 / (len(denominators) * denominators), hidden.shape)
        d_hidden = hidden * scale
        for positions, rows, scores in self._groups:
            scaled = d_hidden[positions]
            scores.T.dot(scaled, d_output[rows])
            _chunked_matmul(scores, output[rows], out=scaled)
        return np.multiply(d_hidden, scale, out=d_hidden)

    def _fill(self, hidden: np.ndarray, output: np.ndarray) -> np.ndarray:
        """Compute all softmax numerators, and return the denominator for each position."""
        output_base2 = output * _BITS
        ones = np.ones(len(output), np.float32)
        for positions, rows, scores in self._groups:
            _chunked_matmul(hidden[positions], output_base2[rows].T.copy(), out=scores)
        _softmax_numerators(
            self._odds,
            lambda: np.maximum.reduceat(self._odds, self._starts).repeat(self._widths),
        )
        return np.concatenate(
            [scores.dot(ones[rows]) for _, rows, scores in self._groups]
        )


def _adam_step(
    params: np.ndarray,
    grad: np.ndarray,
    exp_avg: np.ndarray,
    exp_avg_sq: np.ndarray,
    lr: float,
) -> None:
    """Update the parameters and both moment estimates in place, and zero the gradient for the next step."""
    # The offset keeps the moments of unused rows from decaying into subnormal floats, which are slow.
    grad += 1e-15
    exp_avg *= 0.9
    exp_avg += grad
    exp_avg_sq *= 0.99
    exp_avg_sq += np.square(grad, out=grad)
    update = np.sqrt(exp_avg_sq, out=grad)
    update += 1e-4
    np.divide(exp_avg, update, out=update)
    update *= lr
    params -= update
    grad.fill(0)


def _softmax_numerators(
    logits: np.ndarray, get_maxima: Callable[[], np.ndarray]
) -> None:
    """Exponentiate base-2 logits in place. For each logit, ``get_maxima`` returns the maximum of its softmax.

    Softmax is shift-invariant, so nothing keeps its logits from drifting together. If any logit is out of range, the
    maxima are subtracted from all of them first. Clipping alone would make the drifted logits equal.
    """
    if logits.min() < -_MOST_BITS or logits.max() > _MOST_BITS:
        logits -= get_maxima()
        logits.clip(-_MOST_BITS, 0, out=logits)
    np.exp2(logits, out=logits)


def _pieces(start: int, end: int) -> Iterator[slice]:
    """Split a range into evenly sized slices, each with fewer than twice ``_ROWS_PER_MATMUL`` rows."""
    num_chunks = (end - start) // _ROWS_PER_MATMUL or min(end - start, 1)
    return starmap(
        slice,
        pairwise(
            [*(start + (end - start) * i // num_chunks for i in range(num_chunks)), end]
        ),
    )


def _chunked_matmul(rows: np.ndarray, matrix: np.ndarray, out: np.ndarray) -> None:
    """Write ``rows @ matrix`` to ``out``, in chunks if there are many rows."""
    if len(rows) < _ROWS_PER_MATMUL:
        rows.dot(matrix, out)
        return
    for chunk in _pieces(0, len(rows)):
        np.matmul(rows[chunk], matrix, out[chunk])


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over a short last axis. A matrix product is several times faster than ``sum`` here."""
    size = values.shape[-1]
    return values.reshape(-1, size) @ np.ones(size, values.dtype)


def _row_maxima(values: np.ndarray) -> np.ndarray:
    """Take the maximum over a short last axis. Pairwise reduction across all rows is many times faster than ``max``."""
    size, values = values.shape[-1], values.ravel()
    while size % 2 == 0:
        size = size // 2
        values = np.maximum(values[::2], values[1::2])
    return (
        values
        if size == 1
        else np.maximum.reduceat(values, np.arange(0, len(values), size))
    )


def _broadcast_rows(row_values: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Repeat each row's value along the last axis. A matrix product is faster than broadcasting along short rows."""
    padded = np.zeros((len(row_values), 2), row_values.dtype)
    padded[:, 0] = row_values
    return (padded @ np.ones((2, shape[-1]), row_values.dtype)).reshape(shape)
