"""Exact substring deduplication by suffix sorting.

A byte is removed if it lies in a window of ``min_length`` bytes that also occurs in a document with
a smaller id. Sorting the suffixes to that depth makes identical windows adjacent. To sort in many
small buckets and avoid shuffling every suffix, the job relies on identical windows having the same
*anchor* (minimizer): their half-length substring with the smallest hash.

1. Texts are hash-partitioned into chunks once. Each chunk emits its anchor hashes to be counted.
   A window whose anchor occurs only once is unique and needs no sorting.
2. Adjacent windows with the same shared anchor are shuffled as one *segment*, deduplicated within
   each chunk. To avoid skew, windows with a very frequent anchor are shuffled individually,
   partitioned by a hash of their full content.
3. Each bucket sorts its suffixes and reports which also occur in an earlier document.
4. Each chunk removes those windows from its texts.

Requests are sent as packed records and replies preserve their order, so positions are not shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from eventimpact.errors import InvalidArgumentError
from eventimpact.llm import arrays
from eventimpact.llm.arrays import (
    TextBuffer,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from eventimpact.llm.documents import text_or_empty
from eventimpact.llm.suffix_sort import deep_shallow_sort
from eventimpact.settings import get_shuffle_partitions

UNIQUE, SHARED, FREQUENT = 0, 1, 2
ANCHOR_RECORD = np.dtype([("hash", "<u4"), ("count", "<u2")])
MAX_COUNT = np.iinfo(np.uint16).max
MAX_DOC_ID = np.iinfo(np.int64).max
# Batch size for hashing windows and sorting suffixes.
SLAB_SIZE = 1 << 16
POSITION_MASK = np.uint64(2 * SLAB_SIZE - 1)

MESSAGE_SCHEMA = "chunk bigint, bucket bigint, records binary"
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    chunk_bytes: int = 4 << 20,
    frequent_count: int = 4096,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes found in a document with a smaller id.

    Returns doc_id, n_bytes, removed (the maximal byte ranges, end exclusive) and kept (the
    remaining bytes, which may split a character). ``chunk_bytes`` limits memory per task and
    ``frequent_count`` limits the segments sent to one task per anchor; neither affects the result.

    Each input row produces one output row. Null text is treated as empty. Duplicates within a
    text, or between rows with the same id, are retained. Null ids sort last. Other columns are
    ignored. A very long text increases the size of its chunk, and empty input returns no rows.
    """
    if not 16 <= min_length <= 112:
        raise InvalidArgumentError("min_length must lie between 16 and 112 bytes")
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + min_length)).first()[0] or 1
    layout = ShuffleLayout(
        min_length, math.ceil(total_bytes / chunk_bytes), min(frequent_count, MAX_COUNT)
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    chunked_texts = texts.withColumn(
        "chunk", pmod(xxhash64("doc_id", "text"), layout.n_parts)
    )
    chunks = chunked_texts.repartition(n_partitions, "chunk").groupBy("chunk")

    def process_requests(
        requests: DataFrame, record_dtype: np.dtype, handler: Callable
    ) -> DataFrame:
        buckets = requests.repartition(n_partitions, "bucket").groupBy("bucket")
        replies = buckets.applyInArrow(
            lambda messages: _build_bucket_replies(messages, record_dtype, handler),
            MESSAGE_SCHEMA,
        )
        return replies.repartition(n_partitions, "chunk")

    anchors = chunks.applyInArrow(
        lambda rows: Chunk(rows, layout).ask_anchors(), MESSAGE_SCHEMA
    )
    anchor_classes = process_requests(anchors, ANCHOR_RECORD, layout.grade_anchors)
    segments = chunks.cogroup(anchor_classes.groupBy("chunk")).applyInArrow(
        lambda rows, replies: Chunk(rows, layout).ask_segments(replies), MESSAGE_SCHEMA
    )
    masks = process_requests(
        segments, layout.segment_record, layout.find_earlier_windows
    )
    all_replies = anchor_classes.withColumn("is_mask", lit(False)).union(
        masks.select("*", lit(True))
    )
    return chunks.cogroup(all_replies.groupBy("chunk")).applyInArrow(
        lambda rows, replies: Chunk(rows, layout).cut(replies), RESULT_SCHEMA
    )


@dataclass(frozen=True)
class ShuffleLayout:
    """Parameters shared by chunks and buckets, plus the two bucket-side request handlers."""

    window: int
    n_parts: int
    frequent_count: int

    @property
    def anchor(self) -> int:
        return self.window // 16 * 8

    @property
    def reach(self) -> int:
        """The number of possible anchor positions in a window."""
        return self.window - self.anchor + 1

    @property
    def segment_record(self) -> np.dtype:
        text_field = ("text", "u1", self.window + self.reach - 1)
        window_fields = [("n_windows", "u1"), ("anchor_at", "u1")]
        return np.dtype(
            [text_field, *window_fields, ("hash", "<u4"), ("doc_id", "<i8")]
        )

    def grade_anchors(self, anchors: np.ndarray) -> np.ndarray:
        """Classify each anchor as UNIQUE, SHARED or FREQUENT by its corpus-wide count."""
        _, inverse = np.unique(anchors["hash"], return_inverse=True)
        totals = np.bincount(inverse, anchors["count"])[inverse]
        return np.digitize(totals, [2, max(self.frequent_count, 2)]).astype(np.uint8)

    def find_earlier_windows(self, segments: np.ndarray) -> np.ndarray:
        """Return a bitmask per segment of the windows found in a document with a smaller id."""
        masks = np.zeros(len(segments), np.uint64)
        hash_order = np.argsort(segments["hash"])
        group_starts = arrays.find_run_starts(segments["hash"][hash_order])
        sizes = np.add.reduceat(
            segments["n_windows"][hash_order], group_starts, dtype=np.int64
        )
        group_starts = np.append(group_starts, len(segments))
        for start, end in arrays.split_by_weight(sizes, SLAB_SIZE):
            segment_idx = hash_order[group_starts[start] : group_starts[end]]
            masks[segment_idx] = self._sort_windows(segments[segment_idx])
        return masks

    def _sort_windows(self, segments: np.ndarray) -> np.ndarray:
        counts = segments["n_windows"].astype(np.int64)
        segment_idx = np.repeat(np.arange(len(segments)), counts)
        offsets = concat_ranges(np.zeros_like(counts), counts)
        # Identical windows share an anchor and anchor offset, so use these as the initial buckets.
        bucket_keys = (
            (segments["hash"].astype(np.int64) << 8) + segments["anchor_at"]
        )[segment_idx] - offsets
        bucket_order = np.argsort(bucket_keys)
        suffixes = (segment_idx * segments.itemsize + offsets)[bucket_order]
        order, is_group_start = deep_shallow_sort(
            segments.view(np.uint8),
            suffixes,
            arrays.run_start_mask(bucket_keys[bucket_order]),
            self.window,
        )
        suffix_array = bucket_order[order]
        doc_ids = segments["doc_id"][segment_idx[suffix_array]]
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        is_duplicate = np.empty(len(doc_ids), np.uint64)
        is_duplicate[suffix_array] = doc_ids > min_doc_ids
        return np.bitwise_or.reduceat(
            is_duplicate << offsets.astype(np.uint64), lengths_to_offsets(counts)[:-1]
        )


class Chunk:
    """The texts of one chunk, represented as runs of adjacent windows with the same anchor.

    All state is derived deterministically from the texts, so each stage can recompute it.
    """

    def __init__(self, rows: pa.Table, layout: ShuffleLayout):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.layout = layout
        self.number = rows["chunk"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.texts = TextBuffer(rows["text"].combine_chunks())
        self.words = arrays.sliding_uint64_view(self.texts.data)
        self.starts, self.counts, self.anchor_at, self.hashes = self._anchored_runs()

    def ask_anchors(self) -> pa.Table:
        hashes, counts = np.unique(self.hashes, return_counts=True)
        records = np.empty(len(hashes), ANCHOR_RECORD)
        records["hash"], records["count"] = hashes, np.minimum(counts, MAX_COUNT)
        return self._messages(records, hashes)

    def ask_segments(self, anchor_classes: pa.Table) -> pa.Table:
        segments, hashes, _ = self._distinct_segments(anchor_classes)
        return self._messages(segments, hashes)

    def cut(self, replies: pa.Table) -> pa.Table:
        is_mask = replies["is_mask"].to_numpy()
        segments, _, segment_idx = self._distinct_segments(replies.filter(~is_mask))
        masks = _decode_replies(replies.filter(is_mask), np.uint64)[segment_idx]
        masks[self._ids_at(self.starts) > segments["doc_id"][segment_idx]] = ~np.uint64(
            0
        )
        is_duplicate = np.zeros(len(self.words), bool)
        for offset in range(self.layout.reach):
            is_duplicate[
                self.starts[(masks >> offset & 1 > 0) & (offset < self.counts)] + offset
            ] = True
        return self._without(np.flatnonzero(is_duplicate))

    def _anchored_runs(self) -> list[np.ndarray]:
        """Return each run's start position, window count, anchor offset and anchor hash."""
        layout, offsets = self.layout, self.texts.offsets
        run_batches = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)]
        for base in range(0, len(self.words) - layout.window + 1, SLAB_SIZE):
            words = self.words[base : base + SLAB_SIZE + layout.window - 8].copy()
            n_positions = len(words) - layout.anchor + 8
            hashes = _hash_word_sequences(
                words[shift:][:n_positions] for shift in range(0, layout.anchor, 8)
            )
            sort_keys = (hashes & ~POSITION_MASK) | np.arange(
                n_positions, dtype=np.uint64
            )
            minimizers = _sliding_minimum(sort_keys, layout.reach)
            is_run_start = arrays.run_start_mask(minimizers)
            is_run_start[
                offsets[
                    slice(*np.searchsorted(offsets, [base, base + len(is_run_start)]))
                ]
                - base
            ] = 1
            starts = np.flatnonzero(is_run_start)
            max_windows = (
                offsets[self.texts.owners(base + starts) + 1]
                - base
                - starts
                - layout.window
                + 1
            )
            counts = np.minimum(np.diff(starts, append=len(is_run_start)), max_windows)
            starts = starts[counts > 0]
            counts = counts[counts > 0]
            anchors = (minimizers[starts] & POSITION_MASK).astype(np.int64)
            run_batches.append(
                (base + starts, counts, anchors - starts, hashes[anchors])
            )
        *run_fields, hashes = map(np.concatenate, zip(*run_batches))
        return [*run_fields, arrays.mix64(hashes)]

    def _keep_shared_runs(self, anchor_classes: np.ndarray) -> None:
        """Drop runs with unique anchors and split those with frequent ones into single windows."""
        anchor_classes = anchor_classes[np.unique(self.hashes, return_inverse=True)[1]]
        is_shared = anchor_classes == SHARED
        is_frequent = anchor_classes == FREQUENT
        window = self.layout.window
        window_starts = concat_ranges(
            self.starts[is_frequent], self.counts[is_frequent]
        )
        window_hashes = _hash_word_sequences(
            self.words[window_starts + min(offset, window - 8)]
            for offset in range(0, window, 8)
        )
        self.starts = np.append(self.starts[is_shared], window_starts)
        self.counts = np.append(self.counts[is_shared], np.ones_like(window_starts))
        self.anchor_at = np.append(
            self.anchor_at[is_shared], np.zeros_like(window_starts)
        )
        self.hashes = np.append(self.hashes[is_shared], arrays.mix64(window_hashes))

    def _distinct_segments(
        self, anchor_classes: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the deduplicated segments, their hashes and each run's segment index.

        Each segment is assigned the smallest doc_id among its runs.
        """
        self._keep_shared_runs(_decode_replies(anchor_classes, np.uint8))
        hash_order = np.argsort(self.hashes, kind="stable")
        segment_idx = np.empty(len(hash_order), np.int64)
        segment_batches = [np.zeros(0, self.layout.segment_record)]
        n_segments = 0
        for base in range(0, len(hash_order), SLAB_SIZE):
            runs = hash_order[base : base + SLAB_SIZE]
            encoded = to_binary_array(
                self._segments(runs), np.arange(len(runs) + 1)
            ).dictionary_encode()
            segment_idx[runs] = n_segments + encoded.indices.to_numpy()
            segment_batches.append(
                TextBuffer(encoded.dictionary).data.view(self.layout.segment_record)
            )
            n_segments += len(encoded.dictionary)
        segments = np.concatenate(segment_batches)
        hashes = np.empty(n_segments, np.uint64)
        hashes[segment_idx] = self.hashes
        min_doc_ids = np.full(n_segments, MAX_DOC_ID)
        np.minimum.at(min_doc_ids, segment_idx, self._ids_at(self.starts))
        segments["doc_id"] = min_doc_ids
        return segments, hashes, segment_idx

    def _segments(self, runs: np.ndarray) -> np.ndarray:
        segments = np.zeros(len(runs), self.layout.segment_record)
        width = segments["text"].shape[1]
        padded = np.append(self.texts.data, np.zeros(width, np.uint8))
        segment_bytes = np.lib.stride_tricks.sliding_window_view(padded, width)[
            self.starts[runs]
        ]
        lengths = (self.counts[runs] + self.layout.window - 1).astype(np.uint8)
        segments["text"] = segment_bytes * (
            np.arange(width, dtype=np.uint8) < lengths[:, None]
        )
        segments["n_windows"], segments["anchor_at"] = (
            self.counts[runs],
            self.anchor_at[runs],
        )
        segments["hash"] = self.hashes[runs]
        return segments

    def _ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(MAX_DOC_ID).to_numpy()[
            self.texts.owners(positions)
        ]

    def _messages(self, records: np.ndarray, hashes: np.ndarray) -> pa.Table:
        """Pack records into one compressed row per bucket.

        ``hashes`` must be in ascending order; their upper 32 bits determine the bucket.
        """
        buckets = ((hashes >> 32) * self.layout.n_parts >> 32).astype(np.int64)
        bucket_starts = arrays.find_run_starts(buckets)
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = to_binary_array(records, np.append(bucket_starts, len(records)))
        compressed = pa.array(map(compress, np.asarray(payloads)), pa.binary())
        chunk_ids = np.full(len(bucket_starts), self.number)
        return pa.table(
            {
                "chunk": chunk_ids,
                "bucket": buckets[bucket_starts],
                "records": compressed,
            }
        )

    def _without(self, window_starts: np.ndarray) -> pa.Table:
        """Build the result rows by removing the windows at ``window_starts`` (sorted ascending)."""
        offsets = self.texts.offsets
        text_idx = self.texts.owners(window_starts)
        is_span_start = arrays.run_start_mask(text_idx) | (
            np.diff(window_starts, prepend=0) > self.layout.window
        )
        starts = window_starts[is_span_start]
        ends = window_starts[np.roll(is_span_start, -1)] + self.layout.window
        text_idx = text_idx[is_span_start]
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), offsets[-1:]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
        deduplicated = to_binary_array(
            self.texts.data[keep_mask],
            offsets - lengths_to_offsets(ends - starts)[span_offsets],
        )
        spans = [starts - offsets[text_idx], ends - offsets[text_idx]]
        spans = pa.StructArray.from_arrays(spans, ["start", "end"])
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": deduplicated.cast(pa.binary()),
            }
        )


def _build_bucket_replies(
    messages: pa.Table, record_dtype: np.dtype, handler: Callable
) -> pa.Table:
    """Replace each request record in a bucket's messages with its reply from ``handler``."""
    decompress = zstandard.ZstdDecompressor().decompress
    requests = TextBuffer(
        pa.array(map(decompress, messages["records"].to_pylist()), pa.large_binary())
    )
    replies = to_binary_array(
        handler(requests.data.view(record_dtype)),
        requests.offsets // record_dtype.itemsize,
    )
    return messages.set_column(2, "records", replies.cast(pa.binary()))


def _decode_replies(replies: pa.Table, dtype: type) -> np.ndarray:
    """Decode one chunk's replies in request order."""
    return np.frombuffer(
        b"".join(replies.sort_by("bucket")["records"].to_pylist()), dtype
    )


def _hash_word_sequences(words) -> np.ndarray:
    """Hash each sequence of 64-bit words. Only the upper bits are well mixed."""
    hashes = np.uint64(0)
    for word in words:
        hashes = (hashes ^ (hashes >> 32) ^ word) * arrays.SPLITMIX_MULTIPLIER_A
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
