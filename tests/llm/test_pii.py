"""Tests for PII seed formats against Python regexes and bootstrapping on synthetic identifiers."""

import re
from collections import Counter

import pytest

from eventimpact.llm.pii import (
    DISCOVERED_KIND,
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
)
from tests.llm.corpus import documents

# All addresses and numbers in this file are synthetic test data.
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "ann@mail.example",
    "b.c+d@x-y.example.org",
    "@",
    ".",
    "-",
    " ",
    " ",
    "+",
    "é",
    "🙂",
]
FRAGMENTS += [
    "192.0.2.1",
    "192.0.2.256",
    "000192.0.2.7",
    "99999999999.1.1.1",
    "7",
    "word",
    "a@b",
]
FRAGMENTS += [
    "4111 1111 1111 1111",
    "4111-1111-1111-1112",
    "+1 (202) 555-0143",
    "+44 20 79",
    "\n",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_seed_spans(text):
    spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, regex) in enumerate(PII_PATTERNS.items())
        for match in re.finditer(regex, text or "")
        if is_valid(kind, match[0])
    ]
    return tuple((start, end, kind) for start, _, end, kind in sorted(spans))


def collect_discovered_pii(spark, rows, **settings):
    pii_df = find_personal_data(documents(spark, rows), BootstrapConfig(**settings))
    texts = dict(rows)
    spans = [(row.doc_id, span) for row in pii_df.collect() for span in row.spans]
    return {
        (doc_id, texts[doc_id][span.start : span.end])
        for doc_id, span in spans
        if span.kind == DISCOVERED_KIND
    }


@pytest.fixture
def planted(rng):
    """Return documents that take two bootstrap iterations to reveal every identifier.

    Seed phone numbers yield the "ring" pattern, which matches three short numbers.
    Those numbers in turn yield the "badge" pattern.
    """
    texts = [f"please ring +1 202 555 01{n:02}" for n in range(12)]
    texts += [
        f"{phrase} 555-020{n}"
        for n in range(3)
        for phrase in ("please ring", "staff badge")
    ]
    texts += ["staff badge ZX_4471", "model T1000X on sale", "it is 555-0200 again"]
    texts += [f"the n{n}@mail.example" for n in range(5)] + [
        "the year 1999-2000",
        "the cat " * 40,
    ]
    return [(n, f"w{'x' * n} {text} y{'z' * n}") for n, text in enumerate(texts)]


def test_seed_spans_match_python_regexes_on_fuzzed_text(spark, rng):
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12)))) for n in range(700)
    ]
    rows += [
        (800, None),
        (801, ""),
        (None, FRAGMENTS[0]),
        (802, FRAGMENTS[0]),
        (802, FRAGMENTS[0]),
    ]
    rows += [(802, "a@b.c_d@e.f 1.2.3.4.5.6.7.8"), (803, "🙂 192.0.2.1, " * 3000)]
    actual = Counter(
        (
            row.doc_id,
            tuple(span[:3] for span in row.spans if span.kind != DISCOVERED_KIND),
        )
        for row in find_personal_data(documents(spark, rows)).collect()
    )
    assert actual == Counter((doc_id, find_seed_spans(text)) for doc_id, text in rows)


def test_long_runs_cause_no_regex_stack_overflow_or_excessive_backtracking(spark):
    runs = [fragment * 150_000 + "!1" for fragment in ("a", "1", "1 ", "a-", "a1.")]
    rows = [*enumerate(runs), (9, "x@" + "b." * 100_000 + "c")]
    actual = {
        row.doc_id: row.spans
        for row in find_personal_data(documents(spark, rows)).collect()
    }
    assert actual == dict.fromkeys(range(5), []) | {9: [(0, 200_003, "email", 1.0)]}


def test_each_iteration_discovers_more_identifiers(spark, planted):
    first_iteration = {(12 + n, f"555-020{n // 2}") for n in range(6)} | {
        (20, "555-0200")
    }
    assert collect_discovered_pii(spark, planted, iterations=1) == first_iteration
    assert collect_discovered_pii(spark, planted) == first_iteration | {(18, "ZX_4471")}


def test_patterns_are_not_learned_from_common_words_or_duplicates(spark, planted):
    extra_rows = [(100 + n, "code x@mail.example") for n in range(30)] + [
        (200, "code AB-12345")
    ]
    patterns = learn_patterns(documents(spark, planted + extra_rows)).collect()
    assert {row.phrase for row in patterns} == {
        "ring",
        "please ring",
        "badge",
        "staff badge",
    }


def test_duplicate_documents_and_lines_do_not_suppress_a_pattern(spark, planted):
    texts = ["please ring us", "please\nring\nsoon"] * 200
    texts += [f"note {n}\nplease ring the shop\npage {n}" for n in range(200)]
    expected = {(12 + n, f"555-020{n // 2}") for n in range(6)} | {(20, "555-0200")}
    assert (
        collect_discovered_pii(spark, [*planted, *enumerate(texts, 100)], iterations=1)
        == expected
    )


def test_confidence_counts_each_distinct_negative_context_once(spark):
    positives = [
        f"w{n} ring{sep}+1 202 555 01{n:02}{sep}now y{n}"
        for n, sep in enumerate(" \n" * 6)
    ]
    # Each pattern has five distinct contexts without an identifier: two different lines,
    # two adjacent words on another line and one document boundary.
    negatives = [
        "ring us now",
        "do ring us now",
        "ring\nus\nnow",
        "ring\n\nthem\n\nnow",
        "now ring",
    ]
    patterns = learn_patterns(
        documents(spark, list(enumerate((positives + negatives) * 20)))
    ).collect()
    assert {
        (row.side, row.phrase): row.confidence for row in patterns
    } == pytest.approx({("before", "ring"): 12 / 18, ("after", "now"): 12 / 18})


def test_empty_table_and_plan_has_no_python_udfs(spark, capsys):
    pii_df = find_personal_data(spark.sql("SELECT 1L AS doc_id, 'a' AS text").limit(0))
    assert pii_df.isEmpty()
    pii_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
