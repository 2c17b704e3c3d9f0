"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, all of which must occur in a matching
document. With shingles ordered by ascending corpus frequency, the prefix filter therefore needs
only the rarest one, which becomes the join key. Candidate pairs are pruned if the document is too
short, or if the shingle is too close to either end for the window to fit. The remaining candidates
are verified word by word over a span of the window's length.

Full texts are never shuffled. A Bloom filter of bounded size removes most shingles before the
joins. False positives affect only runtime, so the benchmark can be of any size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    split,
    struct,
    when,
    zeroifnull,
)

from eventimpact.llm import arrays
from eventimpact.llm.arrays import WordBuffer
from eventimpact.llm.documents import (
    KEY_FIELD,
    document_key,
    select_keyed_texts,
    text_or_empty,
)
from eventimpact.operators.joins import skew_join
from eventimpact.operators.ordering import first_per_group
from eventimpact.scratch import materialize

# Every non-alphanumeric ASCII character is a word delimiter.
WORD_BYTES = arrays.build_byte_mask(
    b for b in range(256) if b >= 0x80 or bytes([b]).isalnum()
)
SHINGLE_WORDS = 3
MAX_FILTER_WORDS = 1 << 22

PROBE_SCHEMA = (
    f"{KEY_FIELD}, n_words bigint, shingle bigint, position bigint, context binary"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find the word spans in each row that match a window of a ``benchmark`` item (item_id, text).

    A window is ``window_words`` consecutive words, or all words of a shorter item. Matching ignores
    ASCII case and punctuation. Returns key, doc_id, n_words, n_hit, hits (the matched word ranges,
    end exclusive) and item_ids (sorted).

    Null or empty text has no words, so such items match nothing. Items with a null ID produce hits
    but are omitted from item_ids. Duplicate rows get identical results, other columns are ignored,
    and long texts are not truncated. An empty corpus yields no rows; an empty benchmark, no hits.
    """
    item_windows = materialize(_build_item_windows(benchmark, window_words))
    lengths = item_windows.select(least("length", lit(SHINGLE_WORDS))).distinct()
    shingle_sizes = sorted(size for size, in lengths.collect())
    texts = select_keyed_texts(docs)
    prefixes = materialize(_select_rarest_shingles(item_windows, texts, shingle_sizes))
    probes = materialize(_build_probes(texts, prefixes, shingle_sizes, window_words))

    start = col("position") - col("offset")
    long_enough = col("length") <= col("n_words")
    in_bounds = (start >= 0) & (start + col("length") <= col("n_words"))
    context_offset = least("position", lit(window_words - 1)) - col("offset")
    span = F.slice(
        split(col("context").cast("string"), " "), context_offset + 1, "length"
    )
    is_match = array_join(span, " ").cast("binary") == col("window")
    matches = materialize(
        skew_join(
            probes.filter("shingle IS NOT NULL").distinct(), prefixes, ["shingle"]
        )
        .filter(when(long_enough & in_bounds, is_match))
        .select(
            "key", "window", start.alias("start"), (start + col("length")).alias("end")
        )
    )

    items = skew_join(
        matches, item_windows.select("window", "item_id").distinct(), ["window"]
    )
    items = items.groupBy("key").agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    match_summary = _compute_word_coverage(matches).join(items, "key")
    return (
        probes.filter("shingle IS NULL")
        .join(match_summary, "key", "left")
        .select(
            "key",
            "key.doc_id",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            *[coalesce(name, array()).alias(name) for name in ("hits", "item_ids")],
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows that contain a benchmark window, leaving the other rows unchanged."""
    contamination = find_contamination(docs, benchmark, window_words)
    # Materializing the keys gives Spark size statistics, so it can broadcast them if small enough.
    contaminated_keys = materialize(contamination.filter("n_hit > 0").select("key"))
    return docs.join(
        contaminated_keys, document_key() == contaminated_keys["key"], "left_anti"
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return (item_id, window, length, shingles) with each window's text and ordered shingles."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = WordBuffer(batch["text"], WORD_BYTES)
            lengths = np.minimum(words.counts, window_words)
            hashes = _hash_words(words)
            for length in np.unique(lengths[lengths > 0]):
                counts = np.where(lengths == length, words.counts - length + 1, 0)
                starts = arrays.concat_ranges(words.first[:-1], counts)
                size = min(length, SHINGLE_WORDS)
                shingles = _hash_shingles(hashes, size)[
                    starts[:, None] + np.arange(length - size + 1)
                ]
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(
                            np.repeat(np.arange(len(batch)), counts)
                        ),
                        "window": words.phrases(starts, starts + length).cast(
                            pa.binary()
                        ),
                        "length": np.full(len(starts), length),
                        "shingles": pa.array(list(shingles)),
                    }
                )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, window binary, length bigint, shingles array<bigint>"
    return benchmark.select("item_id", text_or_empty().alias("text")).mapInArrow(
        extract_windows, schema
    )


def _select_rarest_shingles(
    item_windows: DataFrame, texts: DataFrame, sizes: list[int]
) -> DataFrame:
    """Select each distinct window's prefix: its rarest shingle in the corpus, with its offset."""
    window_shingles = item_windows.select(
        "window", "length", posexplode("shingles").alias("offset", "shingle")
    )
    bloom = _build_bloom_filter(window_shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            _, shingles = _find_candidate_shingles(
                WordBuffer(batch["text"], WORD_BYTES), sizes, bloom.value
            )
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)), ["shingle", "n"]
            )

    counts = texts.select("text").mapInArrow(count_shingles, "shingle bigint, n bigint")
    frequencies = counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))
    with_frequency = skew_join(
        window_shingles.distinct(), frequencies, ["shingle"], "left"
    )
    rarest = first_per_group(
        with_frequency, ["window"], [asc_nulls_first("frequency"), "offset"]
    )
    return rarest.filter("frequency > 0").drop("frequency")


def _build_probes(
    texts: DataFrame, prefixes: DataFrame, sizes: list[int], window_words: int
) -> DataFrame:
    """Emit one null-shingle row per text, plus one row per candidate prefix with its context."""
    bloom = _build_bloom_filter(prefixes)

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "n_words", "shingle", "position", "context"]
        for batch in arrays.split_batches(batches):
            words = WordBuffer(batch["text"], WORD_BYTES)
            null_cols = [
                pa.nulls(len(batch), dtype)
                for dtype in (pa.int64(), pa.int64(), pa.binary())
            ]
            yield pa.record_batch([batch["key"], words.counts, *null_cols], names)

            starts, shingles = _find_candidate_shingles(words, sizes, bloom.value)
            row_idx = np.searchsorted(words.first, starts, side="right") - 1
            doc_start = words.first[row_idx]
            doc_end = words.first[row_idx + 1]
            context = words.phrases(
                np.maximum(starts - window_words + 1, doc_start),
                np.minimum(starts + window_words, doc_end),
            )
            probe_cols = [
                doc_end - doc_start,
                shingles,
                starts - doc_start,
                context.cast(pa.binary()),
            ]
            yield pa.record_batch([batch["key"].take(row_idx), *probe_cols], names)

    return texts.mapInArrow(emit_probes, PROBE_SCHEMA)


def _compute_word_coverage(matches: DataFrame) -> DataFrame:
    """Return each document's matched ranges and the number of words in their union."""
    prior_rows = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = col("end") - greatest("start", F.max("end").over(prior_rows))
    return (
        matches.withColumn("added", greatest(newly_covered, lit(0)))
        .groupBy("key")
        .agg(
            F.sum("added").alias("n_hit"),
            array_sort(collect_list(struct("start", "end"))).alias("hits"),
        )
    )


def _hash_words(words: WordBuffer) -> np.ndarray:
    """Hash each word from its length and its first and last eight bytes."""
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds) - 1
    u64_view = arrays.sliding_uint64_view(words.data)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    head = u64_view[starts] << excess_bits
    tail = u64_view[starts + np.maximum(lengths - 8, 0)] << excess_bits
    return arrays.mix64(
        head + (tail >> 7) * arrays.SPLITMIX_MULTIPLIER_B + lengths.view(np.uint64)
    )


def _hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every shingle of ``size`` consecutive words."""
    hashes = word_hashes
    for offset in range(1, size):
        hashes = hashes[:-1] * arrays.SPLITMIX_MULTIPLIER_A + word_hashes[offset:]
    return hashes.view(np.int64)


def _find_candidate_shingles(
    words: WordBuffer, sizes: list[int], bloom: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of each shingle that passes the Bloom filter.

    The few shingles that span two texts are rejected later by the bounds check.
    """
    word_hashes = _hash_words(words)
    candidates = [np.zeros((2, 0), np.int64)]
    for size in sizes:
        shingles = _hash_shingles(word_hashes, size)
        bits = bloom.take(shingles >> 32 & len(bloom) - 1)
        starts = np.flatnonzero(
            bits >> (shingles >> 26 & 63) & bits >> (shingles >> 20 & 63) & 1
        )
        candidates.append(np.stack([starts, shingles[starts]]))
    return tuple(np.concatenate(candidates, axis=1))


def _build_bloom_filter(df: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter of at most ``MAX_FILTER_WORDS`` 64-bit words.

    Each ``shingle`` sets two bits within a single word.
    """
    n_words = min(1 << (4 * df.count()).bit_length(), MAX_FILTER_WORDS)
    mask_a, mask_b = (
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))" for shift in (26, 20)
    )
    nonzero_words = (
        df.groupBy(shiftright("shingle", 32).bitwiseAND(n_words - 1).alias("word"))
        .agg(expr(f"bit_or({mask_a} | {mask_b}) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bloom)
