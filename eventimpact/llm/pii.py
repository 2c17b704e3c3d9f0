"""Detect PII in text using four fixed formats, and discover other identifiers by bootstrapping.

Matches of the fixed formats are the seeds. The one or two words on either side of an identifier
form a context *pattern*, and patterns and their adjacent values form a bipartite graph. Scores are
propagated iteratively, as in Snowball (Agichtein and Gravano, 2000): a pattern's confidence is the
share of its uses next to trusted values, and a value's trust is derived from its high-confidence
patterns. For example, "call me on" gains enough confidence to identify a local phone number that
matches no fixed format, while "the" never does.

Implemented entirely in Spark SQL, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    stack,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from eventimpact.llm.documents import select_keyed_texts
from eventimpact.operators.joins import HotKeys, skew_join
from eventimpact.scratch import materialize

# Seed regexes. The possessive quantifiers and lookbehinds don't affect what matches; they keep
# matching time linear and stack depth constant on long runs of letters or digits.
SEED_FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
# Candidate identifiers: groups of digits, or a token containing a digit, "_" or "@".
CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}_@])(?<![\p{L}\p{N}_@][./-])(?:"
    r"[0-9]++(?:[\x20./-][0-9]++)++(?![\p{L}_@])"
    r"|(?:\p{L}++[./-]?+)*+[0-9_@]++(?:[./-]?+[\p{L}\p{N}_@]++)*+)"
)
MIN_CANDIDATE_LENGTH = 5
PII_KINDS = [*SEED_FORMATS, DISCOVERED_KIND]
# Every match contains one of these characters, so most texts can be filtered out early.
PREFILTER_PATTERN = "[0-9_@]"
SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
CONTEXT_CHARACTERS = 80
# Phrases are prefiltered on this many bits of their hash, which bounds the broadcast size.
PREFILTER_BITS = 20


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrap settings. Patterns need ``min_support`` trusted values and ``min_confidence``."""

    iterations: int = 4
    min_support: int = 3
    min_confidence: float = 0.5


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Detect PII in each row and return key, doc_id and spans, an array of (start, end, kind, trust).

    Offsets are in code points, with ``end`` exclusive. Spans are sorted by start, then in
    ``PII_KINDS`` order. Seeds have trust 1 and may overlap if their kinds differ. A discovered
    identifier never overlaps a seed, and is reported wherever its value occurs.

    Null or empty texts have no spans, and long texts are scanned in full. Duplicate rows get
    identical results, other columns are ignored, and empty input returns no rows.
    """
    texts = select_keyed_texts(docs)
    mentions = materialize(_extract_mentions(texts))
    trusted_values, _ = _bootstrap_identifiers(mentions, texts, config)
    candidates = mentions.filter(col("kind") == DISCOVERED_KIND)
    spans = (
        mentions.filter(col("kind") != DISCOVERED_KIND)
        .withColumn("trust", lit(1.0))
        .unionByName(skew_join(candidates, trusted_values, ["value"]))
    )
    span = struct("start", "end", "kind", "trust").alias("span")
    sorted_spans = array_sort(
        collect_list(struct("start", _kind_priority(col("kind")), span))
    )["span"]
    spans_by_doc = spans.groupBy("key").agg(sorted_spans.alias("spans"))
    joined = texts.select("key").join(spans_by_doc, "key", "left")
    return joined.select("key", "key.doc_id", coalesce("spans", array()).alias("spans"))


def learn_patterns(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return accepted patterns for review: side (before or after), phrase, support, confidence."""
    texts = select_keyed_texts(docs)
    return _bootstrap_identifiers(materialize(_extract_mentions(texts)), texts, config)[
        1
    ]


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract valid seeds and candidates that overlap no seed: key, kind, value, start, end, patterns.

    Spark doesn't return match offsets. Splitting on the regex gives the gaps between matches, and
    a match's end offset is the cumulative length of the gaps and matches up to and including it.
    """

    def extract_matches(kind: str, regex: str) -> Column:
        values = regexp_extract_all("text", lit(regex), 0).alias("values")
        return struct(lit(kind).alias("kind"), lit(regex).alias("regex"), values)

    matches_by_kind = [
        extract_matches(*entry)
        for entry in {**SEED_FORMATS, DISCOVERED_KIND: CANDIDATE_PATTERN}.items()
    ]
    matches_with_context = arrays_zip(
        col("values").alias("value"),
        F.slice("gaps", 1, size("values")).alias("before"),
        F.slice("gaps", 2, size("values")).alias("after"),
    )
    matches = (
        texts.filter(col("text").rlike(PREFILTER_PATTERN))
        .select("key", "text", inline(array(*matches_by_kind)))
        .filter(size("values") > 0)
        .select("key", "kind", "values", split("text", col("regex")).alias("gaps"))
        .select(
            "key", "kind", posexplode(matches_with_context).alias("number", "match")
        )
        .select("key", "kind", "number", "match.value", *_extract_context(col("match")))
        .repartition("key")
        .distinct()
    )
    cumulative_window = Window.partitionBy("key", "kind").orderBy("number")
    valid_spans = (
        matches.withColumn(
            "end", F.sum(col("gap") + length("value")).over(cumulative_window)
        )
        .withColumn("start", col("end") - length("value"))
        .filter(_is_valid(col("kind"), col("value")))
    )

    is_seed = col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy("key")
    max_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (max_seed_end > col("start")) | (next_seed_start < col("end"))
    mentions = valid_spans.withColumn(
        "is_clear", is_seed | ~overlaps_seed.eqNullSafe(True)
    ).filter("is_clear")
    return mentions.select(
        "key",
        "kind",
        "value",
        "start",
        "end",
        _build_context_patterns().alias("patterns"),
    )


def _extract_context(match: Column) -> list[Column]:
    """Return the length of the gap before a match and the two nearest words on each side."""
    words_before = _split_words(right(match["before"], lit(CONTEXT_CHARACTERS)))
    words_after = _split_words(left(match["after"], lit(CONTEXT_CHARACTERS)))
    return [
        length(match["before"]).alias("gap"),
        F.slice(reverse(words_before), 1, 2).alias("before"),
        F.slice(words_after, 1, 2).alias("after"),
    ]


def _build_context_patterns() -> Column:
    def build_pattern(side: str, *indices: int) -> Column:
        phrase = _build_phrase(*[get(side, index) for index in indices])
        return struct(lit(side).alias("side"), phrase.alias("phrase"))

    before = [build_pattern("before", 0), build_pattern("before", 1, 0)]
    after = [build_pattern("after", 0), build_pattern("after", 0, 1)]
    return F.filter(
        array(*before, *after), lambda pattern: pattern["phrase"].isNotNull()
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(lower(text), SEPARATOR_PATTERN), "")


def _build_phrase(first: Column, second: Column | None = None) -> Column:
    return first if second is None else concat(first, lit(" "), second)


def _kind_priority(kind: Column) -> Column:
    return array_position(lit(PII_KINDS), kind).alias("rank")


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        when(kind == "ip", has_valid_octets)
        .when(
            kind == "card", when(length(digits).between(12, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .when(kind == DISCOVERED_KIND, length(value) >= MIN_CANDIDATE_LENGTH)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    weighted_digits = transform(
        reversed_digits, lambda digit, index: digit * (1 + index % 2)
    )
    digit_sums = transform(weighted_digits, lambda n: when(n > 9, n - 9).otherwise(n))
    return aggregate(digit_sums, lit(0), lambda acc, n: acc + n) % 10 == 0


def _bootstrap_identifiers(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the discovered values with their trust scores, and the patterns that support them."""
    pattern_keys = ["side", "phrase"]
    edges = materialize(_build_pattern_graph(mentions, texts, config))
    value_hot_keys = HotKeys(edges, ["value"])
    pattern_hot_keys = HotKeys(edges, pattern_keys)
    trusted_values = edges.select("value", lit(0.0).alias("trust")).limit(0)
    n_trusted = 0
    for _ in range(max(config.iterations, 1)):
        trust = when(col("is_seed"), 1.0).otherwise(col("trust"))
        accepted_patterns = (
            value_hot_keys.join(edges, trusted_values, "left")
            .groupBy(*pattern_keys)
            .agg(
                count(trust).alias("support"),
                _pattern_confidence(trust).alias("confidence"),
            )
            .filter(col("support") >= config.min_support)
            .filter(col("confidence") >= config.min_confidence)
        )
        error_probability = product(1 - col("confidence"))
        evidence_by_value = pattern_hot_keys.join(
            edges.filter("NOT is_seed"), accepted_patterns
        ).groupBy("value")
        trusted_values = materialize(
            evidence_by_value.agg(F.round(1 - error_probability, 6).alias("trust"))
        )
        prev_n_trusted = n_trusted
        n_trusted = trusted_values.count()
        if n_trusted == prev_n_trusted:
            break
    return trusted_values, accepted_patterns


def _pattern_confidence(trust: Column) -> Column:
    """Compute the trust-weighted share of a pattern's uses, with one untrusted use as a prior."""
    return F.sum(trust.cast("decimal(7, 6)")).cast("double") / (F.max("uses") + 1)


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build edges (side, phrase, value, is_seed, uses) for patterns that could meet the thresholds.

    ``uses`` counts a pattern's distinct values plus its distinct *bare* uses, those with no
    adjacent identifier. Duplicate texts or lines therefore don't affect a pattern's confidence.
    """
    pattern_keys = ["side", "phrase"]
    edges = materialize(
        mentions.select(inline("patterns"), "value", "kind")
        .groupBy(*pattern_keys, "value")
        .agg(F.max(col("kind") != DISCOVERED_KIND).alias("is_seed"))
    )
    frequent_patterns = materialize(
        edges.groupBy(*pattern_keys)
        .agg(count("*").alias("n_values"))
        .filter(col("n_values") >= config.min_support)
    )
    candidate_patterns = (
        frequent_patterns.join(
            _count_bare_uses_within_lines(texts, frequent_patterns),
            pattern_keys,
            "left",
        )
        .join(
            _count_bare_uses_across_lines(texts, frequent_patterns, edges),
            pattern_keys,
            "left",
        )
        .fillna(0, ["n_within", "n_across"])
        .withColumn("uses", col("n_values") + col("n_within") + col("n_across"))
        .filter(col("n_values") / (col("uses") + 1) >= config.min_confidence)
    )
    return skew_join(
        edges, candidate_patterns.select(*pattern_keys, "uses"), pattern_keys
    )


def _count_bare_uses_within_lines(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count each pattern's bare uses within the corpus's distinct lines: side, phrase, n_within."""
    lines = texts.select(explode(split("text", "\n")).alias("text")).distinct()
    trigrams = _explode_trigrams(lines, _split_words(col("text")))
    uses = _find_pattern_uses(
        trigrams, patterns, col("second").isNotNull(), col("third").isNotNull()
    )
    identifier_uses = _extract_mentions(
        lines.withColumn("key", xxhash64("text"))
    ).select(inline("patterns"))
    return (
        uses.select("side", "phrase", lit(1).alias("n"))
        .unionByName(identifier_uses.withColumn("n", lit(-1)))
        .groupBy("side", "phrase")
        .agg(greatest(F.sum("n"), lit(0)).alias("n_within"))
    )


def _count_bare_uses_across_lines(
    texts: DataFrame, patterns: DataFrame, edges: DataFrame
) -> DataFrame:
    """Count each pattern's bare uses that cross a line boundary: side, phrase, n_across.

    These uses belong to no single line, so they are counted once per distinct neighbouring word,
    unless one of the pattern's values has that word in the same position. Each text is padded with
    an empty word at both ends.
    """

    def get_boundary_words(words: Column, line_number: Column) -> Column:
        boundary_words = F.filter(
            words, lambda _, index: (index < 2) | (index >= size(words) - 2)
        )
        return transform(
            boundary_words,
            lambda word: struct(word.alias("word"), line_number.alias("line")),
        )

    padding = array(array(lit("")))
    lines = concat(padding, transform(split("text", "\n"), _split_words), padding)
    trigrams = _explode_trigrams(
        texts, flatten(transform(lines, get_boundary_words))
    ).select(
        *[col(name)["word"].alias(name) for name in ("first", "second", "third")],
        (col("first.line") != col("second.line")).alias("pair_crosses"),
        (col("first.line") != col("third.line")).alias("triple_crosses"),
    )
    uses = _find_pattern_uses(
        trigrams, patterns, col("pair_crosses"), col("triple_crosses")
    )
    neighbour_index = when(col("side") == "before", 1).otherwise(-1)
    neighbour = try_element_at(_split_words(col("value")), neighbour_index).alias(
        "neighbour"
    )
    identifier_uses = edges.select("side", "phrase", neighbour).distinct()
    bare_uses = uses.distinct().join(
        identifier_uses, identifier_uses.columns, "left_anti"
    )
    return bare_uses.groupBy("side", "phrase").agg(count("*").alias("n_across"))


def _explode_trigrams(df: DataFrame, tokens: Column) -> DataFrame:
    """Explode an array into trigrams (first, second, third), padded with nulls at the end."""
    second = F.slice("first", 2, size("first")).alias("second")
    third = F.slice("first", 3, size("first")).alias("third")
    return df.select(tokens.alias("first")).select(
        inline(arrays_zip("first", second, third))
    )


def _find_pattern_uses(
    trigrams: DataFrame,
    patterns: DataFrame,
    bigram_filter: Column,
    trigram_filter: Column,
) -> DataFrame:
    """Find uses of the patterns, each with its adjacent word: side, phrase, neighbour.

    One-word phrases come from the first two words of rows matching ``bigram_filter``, and two-word
    phrases from all three words of rows matching ``trigram_filter``. Patterns are matched by hash
    bucket, so the result may include a few false positives.
    """
    first, second, third = map(col, ("first", "second", "third"))
    before, after = lit("before"), lit("after")
    uses = stack(
        lit(4),
        *(before, when(bigram_filter, first), second),
        *(after, when(bigram_filter, second), first),
        *(before, when(trigram_filter, _build_phrase(first, second)), third),
        *(after, when(trigram_filter, _build_phrase(second, third)), first),
    )
    hash_bucket = pmod(xxhash64("side", "phrase"), 1 << PREFILTER_BITS).alias("slot")
    return (
        trigrams.select(uses.alias("side", "phrase", "neighbour"))
        .filter("phrase IS NOT NULL")
        .select("*", hash_bucket)
        .join(broadcast(patterns.select(hash_bucket).distinct()), "slot", "left_semi")
        .drop("slot")
    )
