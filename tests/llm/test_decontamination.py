"""Test benchmark contamination detection against a brute-force n-gram search."""

import re
from collections import Counter, defaultdict

import pytest

from eventimpact.llm import decontamination
from eventimpact.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import documents, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    results = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results[
            doc_id, len(words), len(hit_positions), tuple(sorted(matched_ids - {None}))
        ] += 1
    return results


def collect_contamination(spark, rows, items):
    result = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    ).collect()
    return Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in result)


@pytest.mark.parametrize("filter_words", [1, 1 << 22])
def test_hits_match_brute_force_even_with_a_saturated_filter(
    spark, rng, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    items = [
        (n, generate_text(rng, length))
        for n, length in enumerate([30, 25, 12, 10, 9, 3])
    ]
    items += [
        (10, "Xylo"),
        (11, "xylo, phone"),
        (12, items[0][1]),
        (13, "la " * 14),
        (14, None),
    ]
    items += [(15, "?!"), (None, "an item with no id"), items[1]]

    def sample_excerpt():
        words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, 0, rng.randrange(20)])
        return rng.choice([" ", ", ", "_\n"]).join(
            words[start : start + rng.randint(8, 16)]
        )

    rows = [
        (
            n,
            " ".join(
                rng.choice([sample_excerpt(), generate_text(rng, 3)])
                for _ in range(rng.randint(1, 4))
            ),
        )
        for n in range(120)
    ]
    item_words = items[3][1].split()
    rows += [
        (200, " ".join(item_words[:5])),
        (201, " ".join(item_words[5:])),
        (202, "XYLO-PHONE xylos"),
    ]
    rows += [
        (203, None),
        (204, ""),
        (None, items[0][1]),
        (205, items[2][1]),
        (205, items[2][1]),
    ]
    rows += [(205, "other"), (206, generate_text(rng, 8000) + " " + items[1][1])]
    assert collect_contamination(spark, rows, items) == brute_force_contamination(
        rows, items
    )


def test_flags_ten_word_overlap_but_not_nine(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [
        (1, "So: TWO three four five six seven eight nine ten, eleven!"),
        (2, item[:44]),
    ]
    docs = documents(spark, [*rows, (3, None)])
    benchmark = documents(spark, [(7, item)], ITEMS_SCHEMA)
    (hit,) = find_contamination(docs, benchmark).filter("n_hit > 0").collect()
    assert (hit.doc_id, hit.n_words, hit.n_hit) == (1, 11, 10)
    assert (hit.hits, hit.item_ids) == ([(1, 11)], [7])
    assert sorted(drop_contaminated(docs, benchmark).collect()) == docs.collect()[1:]


def test_handles_empty_inputs(spark):
    assert collect_contamination(spark, [(1, "some words")], []) == Counter(
        [(1, 2, 0, ())]
    )
    assert not collect_contamination(spark, [], [(1, "some words")])
