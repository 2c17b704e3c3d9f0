"""Tests for suffix sorting and substring deduplication against pure-Python references."""

import math
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventimpact.errors import InvalidArgumentError
from eventimpact.llm.repeats import remove_repeated_substrings
from eventimpact.llm.suffix_sort import deep_shallow_sort
from tests.llm.corpus import documents, generate_text


def brute_force_remove_repeats(rows, min_length):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_id_by_substring = {}
    for doc_id, text in sorted(row for row in encoded_rows if row[0] is not None):
        for offset in range(len(text) - min_length + 1):
            first_id_by_substring.setdefault(text[offset : offset + min_length], doc_id)
    results = Counter()
    for doc_id, text in encoded_rows:
        removal_mask = [False] * len(text)
        for offset in range(len(text) - min_length + 1):
            first_id = first_id_by_substring.get(
                text[offset : offset + min_length], math.inf
            )
            if first_id < (math.inf if doc_id is None else doc_id):
                removal_mask[offset : offset + min_length] = [True] * min_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results[
            doc_id,
            len(text),
            tuple((run[0], run[-1] + 1) for run in runs),
            retained_bytes,
        ] += 1
    return results


def collect_repeat_removals(spark, rows, **options):
    result = remove_repeated_substrings(documents(spark, rows), **options).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), r.kept) for r in result
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"a" * 9, b"ab" * 12]), min_size=1
    ),
    st.integers(1, 40),
    st.integers(1, 20),
)
def test_deep_shallow_sort_returns_suffix_array(fragments, depth, shallow_depth):
    text = b"".join(fragments)
    padded = text + bytes(depth)
    offsets = np.arange(len(text))
    suffix_array, group_starts = deep_shallow_sort(
        np.frombuffer(padded, np.uint8), offsets, offsets == 0, depth, shallow_depth
    )
    prefixes = [padded[offset : offset + depth] for offset in suffix_array]
    assert sorted(suffix_array) == list(offsets)
    assert prefixes == sorted(prefixes)
    assert list(group_starts) == [True] + [
        a != b for a, b in zip(prefixes, prefixes[1:])
    ]


def test_removes_50_byte_repeats_and_keeps_49_byte_repeats(spark):
    passage = "".join(chr(ord("0") + n) for n in range(50))
    rows = [
        (1, passage),
        (2, f"!{passage}!"),
        (3, f"!{passage[:49]}!"),
        (4, passage * 2),
    ]
    assert collect_repeat_removals(spark, rows) == Counter(
        [
            (1, 50, (), passage.encode()),
            (2, 52, ((1, 51),), b"!!"),
            (3, 51, ((0, 50),), b"!"),
            (4, 100, ((0, 100),), b""),
        ]
    )
    assert collect_repeat_removals(
        spark, [rows[0], rows[2]]
    ) == brute_force_remove_repeats([rows[0], rows[2]], 1000)


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"chunk_bytes": 3000, "frequent_count": 4},
        {"min_length": 21, "chunk_bytes": 9000},
    ],
)
def test_any_chunking_matches_brute_force(spark, rng, options):
    passages = [generate_text(rng, rng.randint(3, 25)) for _ in range(12)]
    rows = [
        (
            doc_id,
            "".join(
                rng.choice([generate_text(rng, 4), rng.choice(passages)])
                for _ in range(6)
            ),
        )
        for doc_id in rng.sample(range(-50, 500), 70)
    ]
    rows += [(600 + n, rows[0][1]) for n in range(30)]
    rows += [
        (700, None),
        (701, ""),
        (None, rows[1][1]),
        (None, "n" * 60),
        (None, "n" * 60),
    ]
    rows += [rows[2], (702, "a" * 300), (703, "b" + "a" * 70), (704, passages[0] * 3)]
    assert collect_repeat_removals(
        spark, rows, **options
    ) == brute_force_remove_repeats(rows, options.get("min_length", 50))


def test_matches_do_not_cross_document_boundaries(spark, rng):
    text = generate_text(rng, 30)[:60]
    rows = [(1, text[:30]), (2, text[30:]), (3, text)]
    assert all(
        removed == () for _, _, removed, _ in collect_repeat_removals(spark, rows)
    )


def test_very_long_and_repetitive_texts(spark, rng):
    long_text = generate_text(rng, 30_000)
    rows = [(1, long_text), (2, long_text[70_000:] + "?" + long_text[:1000])]
    rows += [(3, "z" * 150_000), (4, "z" * 90_000)]
    assert collect_repeat_removals(
        spark, rows, chunk_bytes=100_000
    ) == brute_force_remove_repeats(rows, 50)


def test_empty_table_and_invalid_min_length(spark):
    assert not collect_repeat_removals(spark, [])
    with pytest.raises(InvalidArgumentError):
        remove_repeated_substrings(documents(spark, []), min_length=3)
