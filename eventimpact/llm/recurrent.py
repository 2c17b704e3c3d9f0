"""A numpy implementation of a bidirectional GRU with attention pooling, including training.

Each word is represented by its hashed embedding concatenated with the mean embedding of its
character n-grams, so unseen spellings of a known stem are recognised. Two gated recurrent units
(Cho et al., 2014) process a window of words in opposite directions, attention pools their hidden
states, and a linear layer outputs the window's logit. A text's toxicity score is the maximum over
its windows. Labels exist only for whole texts, so training backpropagates through the
highest-scoring window.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from eventimpact.llm import arrays
from eventimpact.llm.arrays import (
    TextBuffer,
    WordBuffer,
    lengths_to_offsets,
    concat_ranges,
)

WORD_BYTES = arrays.build_byte_mask(
    b for b in range(256) if b >= 0x80 or bytes([b]).isalnum()
)
GRAM_BYTES = 5
WINDOWS_PER_PASS = 1024
EMBEDDINGS = ("word", "gram")

BATCH_SIZE = 32
MAX_EPOCHS = 8
LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.5
TOTAL_SHRINKAGE = 0.4
# Confidence margin, in standard deviations, applied to the counts that initialize the embeddings.
LOG_RATIO_REGULARIZATION = 2.0


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. Windows of ``window`` words start every ``stride`` words."""

    window: int = 32
    stride: int = 28
    embedding: int = 4
    hidden: int = 8
    bucket_bits: int = 18


class EncodedBatch:
    """A batch of texts encoded as a hashed vocabulary and windows of word ids.

    A text's last window ends at its last word. Short texts are repeated to fill a window, and
    texts without words are padded with word id 0.
    """

    def __init__(self, texts: pa.Array, config: NetworkConfig):
        words = WordBuffer(texts, WORD_BYTES)
        word_bytes = np.concatenate([np.full(1, ord(" "), np.uint8), words.data])
        encoded = arrays.to_binary_array(
            word_bytes, np.append(0, words.bounds + 1)
        ).dictionary_encode()
        self._hash_spellings(TextBuffer(encoded.dictionary), config.bucket_bits)

        last_start = np.maximum(words.counts - config.window, 0)
        n_windows = 1 + (last_start + config.stride - 1) // config.stride
        self.first_window = lengths_to_offsets(n_windows)
        self.text = np.repeat(np.arange(len(n_windows)), n_windows)
        window_idx = np.arange(len(self.text)) - self.first_window[self.text]
        self.start = np.minimum(window_idx * config.stride, last_start[self.text])
        n_words = words.counts[self.text]
        positions = self.start + np.arange(config.window)[:, None] % np.maximum(
            n_words, 1
        )
        word_ids = encoded.indices.to_numpy()
        self.windows = word_ids[
            (words.first[self.text] + 1 + positions) * (n_words > 0)
        ]

    def _hash_spellings(self, vocab: TextBuffer, bucket_bits: int) -> None:
        """Hash words and their n-grams, which start at the preceding space and at each byte."""
        self.first_gram, lengths = vocab.offsets, np.diff(vocab.offsets)
        remaining_bytes = (
            np.repeat(vocab.offsets[1:], lengths) - np.arange(len(vocab.data)) + 1
        )
        excess_bits = (64 - 8 * np.minimum(remaining_bytes, GRAM_BYTES)).view(np.uint64)
        ngram_hashes = arrays.mix64(
            arrays.sliding_uint64_view(np.roll(vocab.data, 1)) << excess_bits
        )
        word_hashes = np.add.reduceat(ngram_hashes, vocab.offsets[:-1])
        self.gram, self.word = (
            (hashes >> 64 - bucket_bits).astype(np.int32)
            for hashes in (ngram_hashes, word_hashes)
        )

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram buckets of the given words and the n-gram count per word."""
        counts = self.first_gram[word_ids + 1] - self.first_gram[word_ids]
        return self.gram[concat_ranges(self.first_gram[word_ids], counts)], counts


class ForwardCache(NamedTuple):
    """Activations cached for the backward pass. The last axis always indexes windows."""

    steps: list[tuple]
    states: np.ndarray
    attention: np.ndarray
    logits: np.ndarray


class Network:
    """A bidirectional GRU classifier. The first axis of the GRU weights is the direction."""

    def __init__(self, config: NetworkConfig, seed: int = 0):
        rng = np.random.default_rng(seed)
        input_dim = 2 * config.embedding
        hidden_dim = config.hidden
        initial_weights = {
            "word": np.zeros((1 << config.bucket_bits, config.embedding)),
            "gram": np.zeros((1 << config.bucket_bits, config.embedding)),
            "input": rng.normal(0, input_dim**-0.5, (2, 3 * hidden_dim, input_dim)),
            "recurrent": rng.normal(
                0, 0.5 * hidden_dim**-0.5, (2, 3 * hidden_dim, hidden_dim)
            ),
            "gate_bias": np.zeros((2, 3 * hidden_dim, 1)),
            "output": rng.normal(0, 1, 2 * hidden_dim),
            "bias": np.full(1, -1.0),
        }
        initial_weights["attention"] = initial_weights["output"]
        self.shape = config
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def worst_windows(self, inputs: EncodedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum logit and the index of the first window with that logit."""
        embeddings = self.embed(inputs, np.arange(len(inputs.word)))
        splits = range(WINDOWS_PER_PASS, inputs.windows.shape[1], WINDOWS_PER_PASS)
        batches = (
            embeddings.take(word_ids, axis=0)
            for word_ids in np.split(inputs.windows, splits, axis=1)
        )
        logits = np.concatenate([self.forward(windows).logits for windows in batches])
        max_logits = np.maximum.reduceat(logits, inputs.first_window[:-1])
        max_idx = np.flatnonzero(
            logits == np.repeat(max_logits, np.diff(inputs.first_window))
        )
        return max_logits, max_idx[np.searchsorted(max_idx, inputs.first_window[:-1])]

    def embed(self, inputs: EncodedBatch, word_ids: np.ndarray) -> np.ndarray:
        ngrams, counts = inputs.grams_of(word_ids)
        sums = np.add.reduceat(
            self.weights["gram"].take(ngrams, axis=0), lengths_to_offsets(counts)[:-1]
        )
        ngram_means = sums / counts[:, None].astype(sums.dtype)
        return np.hstack(
            [self.weights["word"].take(inputs.word[word_ids], axis=0), ngram_means]
        )

    def forward(self, embeddings: np.ndarray) -> ForwardCache:
        """Run the forward pass on word embeddings with axes (position, window, feature)."""
        weights = self.weights
        hidden_dim = self.shape.hidden
        state = np.zeros((2, hidden_dim, embeddings.shape[1]), embeddings.dtype)
        steps = []
        states = []
        for word in _stack_bidirectional(embeddings.transpose(0, 2, 1)):
            input_proj = weights["input"] @ word
            hidden_proj = weights["recurrent"] @ state
            input_proj += weights["gate_bias"]
            gates = sigmoid(
                input_proj[:, : 2 * hidden_dim] + hidden_proj[:, : 2 * hidden_dim]
            )
            reset = gates[:, :hidden_dim]
            update = gates[:, hidden_dim:]
            candidate_proj = hidden_proj[:, 2 * hidden_dim :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_dim :] + reset * candidate_proj
            )
            steps.append((word, state, reset, update, candidate_proj, candidate))
            state = state + update * (candidate - state)
            states.append(state)
        outputs = np.array(
            [[fwd[0], bwd[1]] for fwd, bwd in zip(states, reversed(states))]
        )
        outputs = outputs.reshape(len(states), 2 * hidden_dim, -1)
        scores = weights["attention"] @ outputs
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        logits = (attention * (weights["output"] @ outputs)).sum(axis=0) + weights[
            "bias"
        ]
        return ForwardCache(steps, outputs, attention, logits)

    def backward(
        self, cache: ForwardCache, d_logits: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Return the gradients of the non-embedding weights and of the input embeddings."""
        weights = self.weights
        hidden_dim = self.shape.hidden
        d_values = cache.attention * d_logits
        d_scores = d_values * (
            weights["output"] @ cache.states + weights["bias"] - cache.logits
        )
        gradients = {
            "bias": d_logits.sum(keepdims=True),
            "output": np.einsum("thn,tn->h", cache.states, d_values),
            "attention": np.einsum("thn,tn->h", cache.states, d_scores),
            **{
                name: np.zeros_like(weights[name])
                for name in ("input", "recurrent", "gate_bias")
            },
        }
        d_outputs = weights["output"][:, None] * d_values[:, None]
        d_outputs += weights["attention"][:, None] * d_scores[:, None]
        d_states = np.stack(
            [d_outputs[:, :hidden_dim], d_outputs[::-1, hidden_dim:]], axis=1
        )

        d_next, d_words = 0, []
        for d_state, step in zip(d_states[::-1], reversed(cache.steps)):
            word, state, reset, update, candidate_proj, candidate = step
            d_state = d_state + d_next
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_update = d_state * (candidate - state) * update * (1 - update)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            gradients["input"] += d_input_proj @ word.mT
            gradients["recurrent"] += d_hidden_proj @ state.mT
            gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_next = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
            d_words.append(weights["input"].mT @ d_input_proj)
        d_words = np.array(d_words)
        return gradients, (d_words[::-1, 0] + d_words[:, 1]).transpose(0, 2, 1)


def train(
    batches: list[tuple[EncodedBatch, np.ndarray]],
    config: NetworkConfig,
    steps: int,
    seed: int,
) -> Network:
    """Train a network on minibatches of texts with binary (0 or 1) labels."""
    network = Network(config, seed)
    rng = np.random.default_rng(seed)
    if not batches:
        return network
    _init_embeddings_from_counts(network, batches)
    trainer = Trainer(network)
    n_epochs = min(math.ceil(steps / len(batches)), MAX_EPOCHS)
    for _ in range(n_epochs):
        trainer.shrink_embeddings(TOTAL_SHRINKAGE / n_epochs)
        for batch_idx in rng.permutation(len(batches)):
            trainer.step(*batches[batch_idx])
    return network


def _init_embeddings_from_counts(
    network: Network, batches: list[tuple[EncodedBatch, np.ndarray]]
) -> None:
    """Initialize one feature of each embedding to a regularized toxic-to-clean log-count ratio.

    With random weights, a long text's highest-scoring window is arbitrary and training is very slow.
    """
    counts = {name: np.zeros((len(network.weights[name]), 2)) for name in EMBEDDINGS}
    for inputs, labels in batches:
        pairs = np.sort((inputs.text << 32 | inputs.windows)[inputs.windows > 0])
        text_idx, word_ids = np.divmod(pairs[arrays.run_start_mask(pairs)], 1 << 32)
        ngrams, ngram_counts = inputs.grams_of(word_ids)
        np.add.at(
            counts["word"].ravel(), 2 * inputs.word[word_ids] + labels[text_idx], 1.0
        )
        np.add.at(
            counts["gram"].ravel(),
            2 * ngrams + np.repeat(labels[text_idx], ngram_counts),
            1.0,
        )
    toxic_direction = 0.5 * np.sign(network.weights["output"]).reshape(2, -1)
    for i, name in enumerate(EMBEDDINGS):
        clean, toxic = counts[name].T
        expected = (
            (clean + LOG_RATIO_REGULARIZATION * np.sqrt(clean) + 1)
            * (toxic.sum() + 1)
            / (clean.sum() + 1)
        )
        ratio = (toxic - LOG_RATIO_REGULARIZATION * np.sqrt(toxic)) / expected
        network.weights[name][:, 0] = 0.5 * np.log(np.maximum(ratio, 1))
        candidate_weights = network.weights["input"][:, -network.shape.hidden :]
        candidate_weights[:, :, i * network.shape.embedding] = toxic_direction


class Trainer:
    """Minimizes the logistic loss, using SGD for the embeddings and Adam for all other weights.

    An adaptive optimizer would update rare and frequent words by similar amounts, causing the
    network to overfit to rare words.
    """

    def __init__(self, network: Network):
        self.network = network
        self.moments = {
            name: (0.0, 0.0) for name in network.weights if name not in EMBEDDINGS
        }
        self.n_steps = 0

    def shrink_embeddings(self, threshold: float) -> None:
        """Apply L1 soft thresholding to suppress words that only co-occur with toxic ones."""
        for name in EMBEDDINGS:
            self.network.weights[name] -= np.clip(
                self.network.weights[name], -threshold, threshold
            )

    def step(self, inputs: EncodedBatch, labels: np.ndarray) -> None:
        network = self.network
        top_windows = inputs.windows[:, network.worst_windows(inputs)[1]]
        word_ids, inverse = np.unique(top_windows, return_inverse=True)
        cache = network.forward(network.embed(inputs, word_ids)[inverse])
        d_logits = (sigmoid(cache.logits) - labels) / BATCH_SIZE
        gradients, d_embeddings = network.backward(cache, d_logits.astype(np.float32))
        self._adam(gradients)

        updates = np.column_stack(
            [np.bincount(inverse.ravel(), d.ravel()) for d in d_embeddings.T.mT]
        )
        updates = (-EMBEDDING_LEARNING_RATE * updates * (word_ids > 0)[:, None]).astype(
            np.float32
        )
        word_updates, ngram_updates = np.hsplit(updates, 2)
        ngrams, counts = inputs.grams_of(word_ids)
        _scatter_add_rows(network.weights["word"], inputs.word[word_ids], word_updates)
        _scatter_add_rows(
            network.weights["gram"], ngrams, np.repeat(ngram_updates, counts, axis=0)
        )

    def _adam(self, gradients: dict[str, np.ndarray]) -> None:
        self.n_steps += 1
        step_size = (
            LEARNING_RATE * (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        )
        for name, gradient in gradients.items():
            mean, mean_sq = self.moments[name]
            mean = 0.9 * mean + 0.1 * gradient
            mean_sq = 0.99 * mean_sq + 0.01 * gradient**2
            self.moments[name] = mean, mean_sq
            self.network.weights[name] -= step_size * mean / (np.sqrt(mean_sq) + 1e-6)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _scatter_add_rows(
    table: np.ndarray, row_idx: np.ndarray, updates: np.ndarray
) -> None:
    for column, update in zip(table.T, updates.T):
        np.add.at(column, row_idx, update)
