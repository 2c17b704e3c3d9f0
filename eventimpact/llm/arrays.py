"""NumPy views of Arrow batches for vectorized text processing without per-row loops."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate batch size limits that keep each task's intermediate arrays small.
BATCH_BYTES = 1 << 20
BATCH_ROWS = 4096

# The multipliers of the SplitMix64 finalizer.
SPLITMIX_MULTIPLIER_A = np.uint64(0xBF58476D1CE4E5B9)
SPLITMIX_MULTIPLIER_B = np.uint64(0x94D049BB133111EB)


class TextBuffer:
    """Non-null texts as one array of UTF-8 bytes; text ``i`` is ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


class WordBuffer:
    """Tokenized texts, stored in ``data`` as ASCII-lowercased words, each followed by a space.

    A word is a maximal run of bytes for which the mask ``word_bytes`` is true. Word ``j`` and its
    space span ``bounds[j]:bounds[j + 1]``; text ``i`` contains words ``first[i]:first[i + 1]``.
    """

    def __init__(self, column: pa.Array, word_bytes: np.ndarray):
        texts = TextBuffer(column)
        lowercase_table = np.frombuffer(bytes(range(256)).lower(), np.uint8)
        translation_table = np.where(word_bytes, lowercase_table, ord(" ")).tobytes()
        delimited = np.insert(texts.data, texts.offsets[1:], ord(" "))
        normalized = np.frombuffer(
            delimited.tobytes().translate(translation_table), np.uint8
        )
        word_mask = normalized != ord(" ")
        word_ends = np.flatnonzero(word_mask[:-1] & ~word_mask[1:]) + 1
        word_mask[word_ends] = True
        self.data = normalized[word_mask]
        self.bounds = np.concatenate([[0], np.flatnonzero(self.data == ord(" ")) + 1])
        self.first = np.searchsorted(
            word_ends, texts.offsets + np.arange(len(texts) + 1)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def phrases(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """Return the words in each non-empty range ``start:end`` as space-separated bytes."""
        lengths = self.bounds[end] - self.bounds[start] - 1
        return to_binary_array(
            self.data[concat_ranges(self.bounds[start], lengths)],
            lengths_to_offsets(lengths),
        )


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in batches:
        lengths = np.diff(TextBuffer(batch["text"]).offsets)
        for start, end in split_by_weight(
            np.maximum(lengths, target_bytes // BATCH_ROWS), target_bytes
        ):
            yield batch.slice(start, end - start)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split ``weights`` into index ranges that total under ``limit`` excluding their last item."""
    return pairwise(
        [
            *find_run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist(),
            len(weights),
        ]
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(run_start_mask(values))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the slices ``values[offsets[i]:offsets[i + 1]]`` in a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a uint64 view of the eight bytes at each offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 hash with full avalanche."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIER_A
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIER_B
    return values ^ (values >> 31)
