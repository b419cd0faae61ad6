"""A small causal self-attention language model over subword ids, in NumPy.

A single attention head, with a residual connection and RMS normalisation, processes a window of ids. Its output
reweights the corpus unigram frequencies by token *class*, giving a normalised distribution over the full vocabulary
at the cost of a softmax over the classes only. The model is kept small so it can train on and score every token.

Both softmaxes use a piecewise-linear approximation of exp2 (Schraudolph, 1999) that is several times cheaper than
the exact function. Normalisation and gradients use the approximation itself, so probabilities still sum to one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cinetally.llm.arrays import Ragged, lengths_to_offsets, ranges

_BATCH_TOKENS = 4096
_LEARNING_RATE = 0.04
# Scores and logits are base 2. These limits prevent overflow, so the softmaxes can skip subtracting the maximum.
_MAX_SCORE = 30.0
_MAX_LOGIT = 80.0
_LN_2 = math.log(2)


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    `context` is the window length in tokens and `width` is the embedding dimension, which must be even. During
    scoring, consecutive windows share `overlap` tokens.
    """

    width: int = 16
    context: int = 32
    overlap: int = 8
    classes: int = 64
    embeddings: int = 1024


class Weights(NamedTuple):
    """Weight matrices. `query` fuses the query and key matrices, since a single head only needs their product."""

    embedding: np.ndarray
    position: np.ndarray
    query: np.ndarray
    value: np.ndarray
    output: np.ndarray


class _Activations(NamedTuple):
    """Intermediate results of the forward pass.

    Matrices have shape (features, tokens), except that `inputs` is (tokens, features) and `attention` holds one
    matrix per window. `projected` stacks the keys, queries and values, followed by a row of ones, so the last row
    of `attended` is the softmax denominator used to normalise its other rows.
    """

    embedding_rows: np.ndarray
    inputs: np.ndarray
    projected: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    gain: np.ndarray
    hidden: np.ndarray


class AttentionModel:
    """The model definition. Trainable parameters are passed separately as one flat array.

    `counts` holds the corpus count of each token id. The last id is the boundary token, which serves as both the
    end of one text and the first input of the next.
    """

    def __init__(
        self, tokens: Sequence[bytes], counts: np.ndarray, architecture: Architecture
    ) -> None:
        self.architecture = architecture
        self.boundary = len(counts) - 1
        frequencies = (counts + 0.1) / (counts + 0.1).sum()
        by_frequency = np.argsort(-counts, kind="stable")
        self.class_of = _assign_token_classes(
            [*tokens, b"\n"], frequencies, by_frequency, architecture.classes
        )
        self._log_frequencies = np.log(frequencies).astype(np.float32)
        self._class_shares = np.bincount(
            self.class_of, frequencies, architecture.classes
        ).astype(np.float32)
        # Frequent tokens get their own embedding; the rest share the embedding of their class.
        frequent_ids = by_frequency[: architecture.embeddings - architecture.classes]
        self._embedding_of = self.class_of.copy()
        self._embedding_of[frequent_ids] = architecture.classes + np.arange(
            len(frequent_ids)
        )
        self._causal = np.tri(architecture.context, dtype=np.float32).T.copy()
        self._scored = np.tri(
            architecture.context + 1, architecture.context, -1, dtype=np.float32
        )
        width = architecture.width
        self._embedding_cells = np.arange(architecture.embeddings * width // 2).reshape(
            -1, width // 2
        )
        row_counts = (architecture.embeddings, architecture.context, width, width)
        self._shapes = [
            *((count, width) for count in row_counts),
            (width, architecture.classes),
        ]
        self._bounds = lengths_to_offsets(
            [rows * columns for rows, columns in self._shapes]
        )

    def weights(self, parameters: np.ndarray) -> Weights:
        """Return the weight matrices as views into a flat parameter array."""
        parts = Ragged(parameters, self._bounds).rows()
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return random parameters with a zeroed output layer, so the untrained model predicts unigram frequencies."""
        parameters = (
            np.random.default_rng(seed)
            .normal(0, 0.2, self._bounds[-1])
            .astype(np.float32)
        )
        self.weights(parameters).output[:] = 0
        return parameters

    def trained(self, parameters: np.ndarray, texts: Ragged, seed: int) -> np.ndarray:
        """Return the parameters after one RMSProp epoch over shuffled windows, with linear learning rate decay."""
        windows, starts, remaining, _ = self._windows(texts, overlap=0)
        order = np.random.default_rng(seed).permutation(len(starts))
        batches = self._batches(order)
        parameters, square_avg, gradient = (
            parameters.copy(),
            np.zeros_like(parameters),
            np.empty_like(parameters),
        )
        weights = self.weights(parameters)
        grads = self.weights(gradient)
        limit = _MAX_LOGIT / self.architecture.width
        for step, batch in enumerate(batches):
            self._backward(
                weights, grads, *self._cut(windows, starts[batch], remaining[batch])
            )
            square_avg += max(0.02, 1 / (step + 1)) * (
                gradient * gradient + 1e-14 - square_avg
            )
            parameters -= (
                _LEARNING_RATE
                * (1 - step / len(batches))
                * gradient
                / np.sqrt(square_avg)
            )
            weights.output.clip(-limit, limit, out=weights.output)
        return parameters

    def log10_probabilities(self, parameters: np.ndarray, texts: Ragged) -> np.ndarray:
        """Return each text's log10 probability. Every token, including the end token, is scored exactly once."""
        weights = self.weights(parameters)
        overlap = self.architecture.overlap
        windows, starts, remaining, is_first = self._windows(texts, overlap)
        window_log_probs = np.empty(len(starts))
        projection = _qkv_projection(weights, _exponent_scale(parameters))
        for prefix_len, is_selected in ((0, is_first), (overlap, ~is_first)):
            for batch in self._batches(np.flatnonzero(is_selected)):
                ids, loss_mask = self._cut(windows, starts[batch], remaining[batch])
                log_probs = self._log_probabilities(
                    weights, projection, ids, prefix_len
                )
                window_log_probs[batch] = np.vecdot(
                    log_probs.reshape(len(ids), -1), loss_mask[:, prefix_len:]
                )[:-1]
        return np.add.reduceat(window_log_probs, np.flatnonzero(is_first)) / np.log(10)

    def gradient(
        self, parameters: np.ndarray, windows: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the masked cross-entropy loss in bits. Each window holds `context + 1` ids."""
        gradient = np.empty_like(parameters)
        self._backward(
            self.weights(parameters), self.weights(gradient), windows, loss_mask
        )
        return gradient

    def _log_probabilities(
        self, weights: Weights, projection: np.ndarray, ids: np.ndarray, prefix_len: int
    ) -> np.ndarray:
        """Return the log probability of each target id.

        Only the hidden state is kept from the forward pass, so the output layer can reuse memory in the CPU cache.
        """
        exp_logits = _class_logits(
            weights, self._forward(weights, projection, ids[:, :-1], prefix_len).hidden
        )
        targets = ids[:, prefix_len + 1 :].astype(np.intp).ravel()
        normaliser = self._class_shares @ exp_logits
        target_exp_logits = exp_logits.take(self._cells(self.class_of.take(targets)))
        return np.log(target_exp_logits / normaliser) + self._log_frequencies.take(
            targets
        )

    def _backward(
        self,
        weights: Weights,
        grads: Weights,
        windows: np.ndarray,
        loss_mask: np.ndarray,
    ) -> None:
        """Backpropagate into `grads`, overwriting activations that are no longer needed for cache locality."""
        width = self.architecture.width
        batch_size = len(windows)
        scale = _exponent_scale(weights.query)
        state = self._forward(weights, _qkv_projection(weights, scale), windows[:, :-1])
        d_hidden = self._output_errors(
            weights, grads, state, self.class_of.take(windows[:, 1:].ravel()), loss_mask
        )

        d_attended = _allocate_features(width + 1, d_hidden)
        np.multiply(d_hidden, 1 / state.attended[-1], out=d_attended[:-1])
        d_attended[-1] = -_columnwise_dot(d_attended[:-1], state.attended[:-1])
        keys, queries, values = _parts(state.projected, batch_size)
        d_projected = state.projected[:-1]
        _, d_queries, d_values = _parts(d_projected, batch_size)
        d_scores = values.mT @ _reshape_by_window(d_attended, batch_size)
        np.matmul(
            _reshape_by_window(d_attended[:-1], batch_size),
            state.attention.mT,
            out=d_values,
        )
        d_scores *= _fast_exp2_grad_inplace(state.attention)
        d_keys = d_attended[:-1]
        np.matmul(queries, d_scores.mT, out=_reshape_by_window(d_keys, batch_size))
        np.matmul(keys, d_scores, out=d_queries)
        d_keys *= 1 / scale
        np.add(d_keys, d_hidden, out=d_projected[:width])

        d_query, d_value = (
            (d_projected[width:] @ state.inputs).reshape(2, width, width).mT
        )
        grads.query[:], grads.value[:] = d_query / _LN_2, d_value
        d_inputs = np.matmul(d_projected.T, _qkv_projection(weights), out=state.inputs)
        d_inputs.reshape(batch_size, -1, width).sum(axis=0, out=grads.position)
        # View the floats as complex numbers to scatter-add two values at a time.
        indices = self._embedding_cells.take(state.embedding_rows, axis=0)
        complex_dtype = np.result_type(d_inputs, 1j)
        grads.embedding[:] = 0
        np.add.at(
            grads.embedding.ravel().view(complex_dtype),
            indices.ravel(),
            d_inputs.ravel().view(complex_dtype),
        )

    def _forward(
        self,
        weights: Weights,
        projection: np.ndarray,
        ids: np.ndarray,
        prefix_len: int = 0,
    ) -> _Activations:
        """Run the forward pass. The first `prefix_len` ids of each window are context only and get no hidden state."""
        width = self.architecture.width
        batch_size = len(ids)
        embedding_rows = self._embedding_of.take(ids)
        inputs = weights.embedding.take(embedding_rows, axis=0)
        inputs += weights.position
        inputs = inputs.reshape(-1, width)
        projected = _allocate_features(3 * width + 1, inputs.T)
        np.matmul(projection, inputs.T, out=projected[:-1])
        projected[-1] = 1
        keys, queries, values = _parts(projected, batch_size)

        scores = keys.mT @ queries[..., prefix_len:]
        limit = _MAX_SCORE * _exponent_scale(inputs)
        attention = _fast_exp2_inplace(scores.clip(-limit, limit, out=scores))
        attention *= self._causal[:, prefix_len:].copy()
        hidden = keys.swapaxes(0, 1)[..., prefix_len:].copy().reshape(width, -1)
        attended = _allocate_features(width + 1, hidden)
        np.matmul(values, attention, out=_reshape_by_window(attended, batch_size))
        attended[:-1] *= 1 / attended[-1]
        hidden += attended[:-1]
        inv_rms = 1 / np.sqrt(_columnwise_dot(hidden, hidden) / width + 1e-6)
        hidden *= inv_rms
        return _Activations(
            embedding_rows, inputs, projected, attention, attended, inv_rms, hidden
        )

    def _output_errors(
        self,
        weights: Weights,
        grads: Weights,
        state: _Activations,
        classes: np.ndarray,
        loss_mask: np.ndarray,
    ) -> np.ndarray:
        """Write the output layer's gradient to `grads` and return the gradient of the unnormalised hidden state."""
        hidden = state.hidden
        priors = self._class_shares
        target_indices = self._cells(classes)
        exp_logits = _class_logits(weights, hidden)
        normaliser = priors @ exp_logits
        # The softmax gradient is exp2_grad * (priors / normaliser - one_hot / exp_logits); scale the smaller matrices.
        target_probs = (
            exp_logits.take(target_indices) * priors.take(classes) / normaliser
        )
        d_logits = _fast_exp2_grad_inplace(exp_logits)
        scale = loss_mask.ravel() / (normaliser * _LN_2)
        d_logits.ravel()[target_indices] *= 1 - 1 / target_probs
        scaled_hidden = hidden * scale
        grads.output[:] = (d_logits @ scaled_hidden.T).T * priors
        d_hidden = np.matmul(weights.output * priors, d_logits, out=scaled_hidden)
        d_hidden -= np.multiply(
            hidden, _columnwise_dot(d_hidden, hidden) / len(hidden), out=hidden
        )
        d_hidden *= state.gain * scale
        return d_hidden

    def _cells(self, classes: np.ndarray) -> np.ndarray:
        """Return the flat index of each token's class in a (classes, tokens) matrix."""
        return classes * len(classes) + np.arange(len(classes))

    def _windows(self, texts: Ragged, overlap: int) -> tuple[np.ndarray, ...]:
        """Split texts into context windows.

        Return a sliding window view of the concatenated ids and, for each context window, its start index, the
        number of targets remaining in its text, and whether it is that text's first window.
        """
        context = self.architecture.context
        target_counts = texts.lengths + 1
        boundary = np.array([self.boundary], np.min_scalar_type(self.boundary))
        parts = [part for text in texts.rows() for part in (boundary, text)]
        stream = np.concatenate([*parts, boundary.repeat(context + 1)])
        counts = np.maximum(1, -(-(target_counts - overlap) // (context - overlap)))
        offsets = ranges(0, counts) * (context - overlap)
        starts = np.repeat(lengths_to_offsets(target_counts)[:-1], counts) + offsets
        return (
            sliding_window_view(stream, context + 1),
            starts,
            np.repeat(target_counts, counts) - offsets,
            offsets == 0,
        )

    def _cut(
        self, windows: np.ndarray, starts: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's ids and loss mask. A trailing masked window avoids strides that thrash the CPU cache."""
        return windows[np.append(starts, 0)], self._scored.take(
            np.append(remaining, 0), axis=0, mode="clip"
        )

    def _batches(self, window_indices: np.ndarray) -> list[np.ndarray]:
        batch_size = max(1, _BATCH_TOKENS // self.architecture.context)
        return [
            window_indices[start : start + batch_size]
            for start in range(0, len(window_indices), batch_size)
        ]


def _assign_token_classes(
    tokens: Sequence[bytes],
    frequencies: np.ndarray,
    by_frequency: np.ndarray,
    num_classes: int,
) -> np.ndarray:
    """Assign singleton classes to the most frequent tokens and bucket the rest by shape and two frequency bands."""
    shapes = np.array([_token_shape(token) for token in tokens])
    num_singletons = min(num_classes - 2 * (shapes.max() + 1), len(tokens))
    classes = np.empty(len(tokens), np.int64)
    rare_ids = by_frequency[num_singletons:]
    classes[by_frequency[:num_singletons]] = np.arange(num_singletons)
    for shape in np.unique(shapes[rare_ids]):
        member_ids = rare_ids[shapes[rare_ids] == shape]
        cumulative_freq = np.cumsum(frequencies[member_ids])
        classes[member_ids] = (
            num_singletons + 2 * shape + (cumulative_freq > cumulative_freq[-1] / 2)
        )
    return classes


def _token_shape(token: bytes) -> int:
    """Encode whether a token starts a word and whether it is non-ASCII, lower case, capitalised, numeric or other."""
    stripped = token.lstrip(b" ")
    category_flags = (
        not stripped.isascii(),
        stripped[:1].islower(),
        stripped[:1].isupper(),
        stripped[:1].isdigit(),
        True,
    )
    return 2 * category_flags.index(True) + (stripped != token)


def _qkv_projection(weights: Weights, scale: int = 1) -> np.ndarray:
    """Build the stacked key, query and value projection. Queries are converted to base 2 and multiplied by `scale`."""
    keys = np.eye(len(weights.query), dtype=weights.query.dtype)
    return np.concatenate([keys, weights.query.T / _LN_2 * scale, weights.value.T])


def _class_logits(weights: Weights, hidden: np.ndarray) -> np.ndarray:
    """Return the exponentiated class logits, with shape (classes, tokens)."""
    return _fast_exp2_inplace((weights.output * _exponent_scale(hidden)).T @ hidden)


def _exponent_scale(values: np.ndarray) -> int:
    """Return the input scale that `_fast_exp2_inplace` expects for this dtype.

    The scale is a power of two, so it can be folded into the weights without adding rounding error.
    """
    return 1 << np.finfo(values.dtype).nmant


def _fast_exp2_inplace(exponents: np.ndarray) -> np.ndarray:
    """Approximate exp2 in place for exponents premultiplied by `_exponent_scale`.

    The integer part of each unscaled value becomes the float's exponent, and the fractional part its mantissa.
    """
    float_info = np.finfo(exponents.dtype)
    flat = exponents.ravel()
    bits = flat.view(f"i{flat.itemsize}")
    np.copyto(bits, flat, casting="unsafe")
    bits += (float_info.maxexp - 1) << float_info.nmant
    return flat.reshape(exponents.shape)


def _fast_exp2_grad_inplace(powers: np.ndarray) -> np.ndarray:
    """Compute the derivative of `_fast_exp2_inplace` in place by clearing the mantissa bits of its output."""
    bits = powers.view(f"i{powers.itemsize}")
    bits &= -1 << np.finfo(powers.dtype).nmant
    return powers


def _allocate_features(num_features: int, like: np.ndarray) -> np.ndarray:
    """Allocate an uninitialised (num_features, tokens) array with the token count and dtype of `like`."""
    return np.empty((num_features, like.shape[1]), like.dtype)


def _reshape_by_window(features: np.ndarray, num_windows: int) -> np.ndarray:
    """Return a view with shape (windows, features, tokens per window)."""
    return features.reshape(len(features), num_windows, -1).swapaxes(0, 1)


def _parts(projected: np.ndarray, num_windows: int) -> tuple[np.ndarray, ...]:
    """Split `projected` into per-window views of the keys, queries and values."""
    width = len(projected) // 3
    features = _reshape_by_window(projected, num_windows)
    return features[:, :width], features[:, width : 2 * width], features[:, 2 * width :]


def _columnwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ft,ft->t", left, right)
