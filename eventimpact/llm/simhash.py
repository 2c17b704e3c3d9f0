"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Distinct fingerprints are packed into tiles, and exact Hamming distances between two tiles are
computed with XOR and popcount. All fingerprints in a tile have the same popcount in each of a few
bit segments. Flipping a bit changes one popcount by one, so tiles whose popcounts differ by more
than the radius in total cannot contain a match. These pairs are never generated: each tile is
joined only to tiles with popcounts within the radius. Larger inputs use more segments, which
prunes a larger fraction of the tile pairs.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    exists,
    explode,
    from_json,
    isnull,
    lit,
    lower,
    lpad,
    struct,
    zip_with,
)

from eventimpact.llm import arrays
from eventimpact.llm.components import label_components, find_component_roots
from eventimpact.llm.documents import (
    KEY_FIELD,
    select_keyed_texts,
    select_documents_by_key,
)
from eventimpact.operators.joins import skew_join
from eventimpact.scratch import materialize
from eventimpact.settings import get_shuffle_partitions

HASH_SEED = 42
WORD_BYTES = ~arrays.build_byte_mask(b" \t\n\v\f\r")
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
MAX_SEGMENTS = 16


def compute_simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's key and SimHash fingerprint as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hashes of more than half of the text's shingles. A shingle
    is ``shingle_words`` whitespace-delimited words, with A-Z lowercased. A shorter text forms a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.WordBuffer(batch["text"], WORD_BYTES)
            fingerprints = _majority_bits(*_hash_shingles(words, shingle_words))
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})

    return select_keyed_texts(docs).mapInArrow(
        fingerprint_batches, f"{KEY_FIELD}, fingerprint bigint"
    )


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 1024
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``radius``.

    Returns, for every row, doc_id, fingerprint (16 hex digits), component_id (the group's smallest
    doc_id) and representative (the key of that document). ``tile_size`` does not affect the result.

    Texts without words all have fingerprint 0 and fall into the same group. A null id is the
    representative only if the group has no non-null id. Duplicate rows get identical results, and
    other columns are ignored. Long texts are not truncated, and empty input returns no rows.
    """
    fingerprints = materialize(compute_simhash_fingerprints(docs, shingle_words))
    sort_key = struct(isnull("key.doc_id").alias("has_no_id"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = link_fingerprints(
        distinct_fingerprints.select("fingerprint"), radius, tile_size
    )
    components = label_components(edges).toDF("fingerprint", "label")
    labelled = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "label", coalesce("label", "fingerprint")
        )
    )
    representatives = labelled.groupBy("label").agg(
        F.min("first")["key"].alias("representative")
    )
    groups = skew_join(
        labelled.select("fingerprint", "label"), representatives, ["label"]
    )
    return skew_join(fingerprints, groups, ["fingerprint"]).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("representative.doc_id").alias("component_id"),
        "representative",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_by_simhash`` group, with all columns."""
    groups = group_by_simhash(docs, shingle_words, radius)
    return select_documents_by_key(
        docs, groups.select(col("representative").alias("key"))
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return (fingerprint, hub) edges with the same connected components as the full match graph.

    Each tile pair emits one edge per matched fingerprint, to the smallest fingerprint in its local
    component, so a dense cluster does not expand into all pairwise edges.
    """
    masks = _choose_segment_masks(distinct_fingerprints.count(), tile_size)
    tiles = _build_tiles(distinct_fingerprints, masks, tile_size)
    deltas = [
        delta
        for delta in _enumerate_count_deltas(len(masks), radius)
        if delta >= [0] * len(masks)
    ]
    probes = (
        tiles.select(col("tile").alias("left"), "counts")
        .withColumn("step", explode(from_json(lit(str(deltas)), "array<array<int>>")))
        .withColumn(
            "counts", zip_with("counts", "step", lambda count, delta: count + delta)
        )
    )
    pairs = probes.join(tiles.select(col("tile").alias("right"), "counts"), "counts")
    pairs = pairs.filter(
        exists("step", lambda delta: delta != 0) | (pairs.left <= pairs.right)
    )
    for side in ("left", "right"):
        members = tiles.select(
            col("tile").alias(side), col("members").alias(f"{side}_members")
        )
        pairs = pairs.repartition(
            get_shuffle_partitions(distinct_fingerprints.sparkSession), side
        ).join(members, side)

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.zeros((2, 0), np.int64)]
            for pair in zip(*batch.columns):
                edges.append(
                    _compare_tiles(*[tile.values.to_numpy() for tile in pair], radius)
                )
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), ["fingerprint", "hub"]
            )

    pair_members = pairs.select("left_members", "right_members")
    return pair_members.mapInArrow(
        compare_tile_pairs, "fingerprint bigint, hub bigint"
    ).distinct()


def _hash_shingles(
    words: arrays.WordBuffer, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the number of shingles per text."""
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = arrays.concat_ranges(words.first[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, shingle_words), counts)
    byte_slices = map(slice, words.bounds[starts].data, (words.bounds[ends] - 1).data)
    shingles = map(words.data.tobytes().__getitem__, byte_slices)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8", len(starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Take a bitwise majority vote per text, using byte histograms to avoid unpacking every hash."""
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    has_majority = 2 * np.hstack(votes) > counts[:, None]
    return np.packbits(has_majority, bitorder="little").view("<i8")


def _choose_segment_masks(n_fingerprints: int, tile_size: int) -> list[int]:
    """Return masks for the fewest segments expected to fit the largest popcount bucket in a tile."""
    for n_segments in range(1, MAX_SEGMENTS + 1):
        bounds = list(pairwise(64 * n // n_segments for n in range(n_segments + 1)))
        widths = [high - low for low, high in bounds]
        if (
            n_fingerprints * math.prod(math.comb(w, w // 2) / 2**w for w in widths)
            <= tile_size
        ):
            break
    return [(2**high if high < 64 else 0) - 2**low for low, high in bounds]


def _enumerate_count_deltas(n_segments: int, radius: int) -> Iterator[list[int]]:
    """Yield all per-segment popcount deltas possible with at most ``radius`` bit flips."""
    if n_segments == 0:
        yield []
        return
    for delta in range(-radius, radius + 1):
        yield from (
            [delta, *rest]
            for rest in _enumerate_count_deltas(n_segments - 1, radius - abs(delta))
        )


def _build_tiles(
    distinct_fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Build (tile, counts, members) rows. Range partitioning spreads skewed buckets across tasks."""

    def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            popcounts = batch["counts"].flatten().to_numpy().astype(np.uint8)
            starts = arrays.find_run_starts(popcounts.view(f"V{len(masks)}"))
            index_in_run = arrays.concat_ranges(
                np.zeros_like(starts), np.diff(starts, append=len(batch))
            )
            starts = np.flatnonzero(index_in_run % tile_size == 0)
            members = pa.ListArray.from_arrays(
                np.append(starts, len(batch)), batch["fingerprint"]
            )
            yield pa.record_batch(
                {"counts": batch["counts"].take(starts), "members": members}
            )

    popcounts = array(
        *[bit_count(col("fingerprint").bitwiseAND(mask)) for mask in masks]
    )
    sorted_fingerprints = (
        distinct_fingerprints.select(popcounts.alias("counts"), "fingerprint")
        .repartitionByRange("counts", "fingerprint")
        .sortWithinPartitions("counts", "fingerprint")
    )
    tiles = sorted_fingerprints.mapInArrow(
        pack_tiles, "counts array<int>, members array<bigint>"
    )
    return materialize(tiles.withColumn("tile", col("members")[0]))


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a 2 x N array of matched fingerprints and the minimum of each one's local component."""
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
    edges = np.stack([left[rows], right[columns]])
    nodes, edges = np.unique(edges[:, edges[0] != edges[1]], return_inverse=True)
    return np.stack(
        [nodes, nodes[find_component_roots(edges.reshape(2, -1), len(nodes))]]
    )
