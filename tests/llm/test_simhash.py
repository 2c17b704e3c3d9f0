"""Tests for SimHash grouping against a brute-force pairwise comparison."""

from collections import Counter

import pytest
import xxhash

from eventimpact.llm.components import label_components
from eventimpact.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    group_by_simhash,
)
from eventimpact.settings import ROWS_PER_TASK_KEY
from tests.builders import make_df
from tests.llm.corpus import documents, generate_text
from tests.support import session_settings


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.fixture
def rows(rng):
    rows, words = [], generate_text(rng, 400).split()
    for doc_id in rng.sample(range(100, 200), 25):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        rows.append((doc_id, " ".join(words)))
    rows += [(200 + n, generate_text(rng, n)) for n in range(12)]
    rows += [(300 + n, "One  COPY\tof\nmany, É") for n in range(40)]
    rows += [(299, "one copy of many, É")]
    rows += [
        (1, None),
        (2, " \n "),
        (None, "one copy of many, É"),
        (None, "alone"),
        rows[30],
    ]
    return rows + [(400, generate_text(rng, 20_000)), (401, "one copy of many, é")]


def test_groups_match_pairwise_comparison(spark, rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    groups = find_connected_components(
        distinct_fingerprints, find_pairs_within_radius(distinct_fingerprints, 2)
    )
    assert max(map(len, groups.values())) > 3

    def get_min_doc_id(member_fp):
        return min(
            (
                i
                for i, fp in doc_fingerprints
                if fp in groups[member_fp] and i is not None
            ),
            default=None,
        )

    actual = (
        group_by_simhash(documents(spark, rows), tile_size=4)
        .drop("representative")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (i, f"{fp:016x}", get_min_doc_id(fp)) for i, fp in doc_fingerprints
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(2, 1000), (2, 2), (3, 16), (0, 16)])
def test_tile_pair_pruning_preserves_connected_components(
    spark, rng, radius, tile_size
):
    unsigned = [0, 3, 2**64 - 1, 2**63 - 1]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 30]))
        )
        unsigned.append(rng.choice(unsigned) ^ flip_mask)
    fingerprints = {fp - (fp >> 63 << 64) for fp in unsigned}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    ).coalesce(1)
    edges = link_fingerprints(fingerprints_df, radius, tile_size).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_labels_chain_and_star_components_across_partitions(spark, rng):
    edges = [(n, hub) for n in range(150) for hub in (n, n + 1)]
    edges += [(n, -1) for n in range(200, 300)]
    edges += [(rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(60)]
    with session_settings(spark, {ROWS_PER_TASK_KEY: "60"}):
        labels = dict(
            label_components(make_df(spark, "node bigint, hub bigint", edges)).collect()
        )
    same_hub_pairs = [
        (a, b) for a, hub in edges for b, other_hub in edges if hub == other_hub
    ]
    expected = find_connected_components({node for node, _ in edges}, same_hub_pairs)
    assert {
        a: {b for b in labels if labels[b] == labels[a]} for a in labels
    } == expected


def test_keeps_one_row_per_group_with_all_columns(spark, rng):
    text = generate_text(rng, 50)
    other_text = generate_text(rng, 50)
    docs_df = documents(
        spark, [(5, text), (3, text.title()), (3, text.title()), (None, other_text)]
    )
    docs_df = docs_df.union(documents(spark, [(9, None), (8, ""), (4, text)]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 4, 8, None]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
