"""Entity resolution: match each sponsor record to a company and its ticker symbol.

Records that already have a symbol are the reference data for mapping listings, company names and
brands to symbols. Each record is looked up using every part of its name, and the highest-priority
match is selected. Fuzzy matching joins on single-character deletion variants, which names one typo
apart share, to avoid pairwise comparison.
"""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from eventimpact.functions.aggregates import has_multiple_values
from eventimpact.operators.joins import HotKeys, skew_join
from eventimpact.operators.validation import first_failed_rule
from eventimpact.scratch import materialize

# Legal entity suffixes, which do not help identify a company.
LEGAL_FORMS = (
    "ab ag and co company corp corporation gmbh group holding holdings inc limited llc ltd nv plc "
    "sa se societe spa"
).split()
# Shorter names that differ by one character too often belong to different companies.
MIN_FUZZY_LENGTH = 4
LATIN_CODE_POINTS = range(0xC0, 0x250)
MATCH_PRIORITY = [
    "symbol",
    "listing",
    "name",
    "brand",
    "code",
    "similar_name",
    "similar_brand",
]
# Matches the delimiters between company, brand and former names, and notes such as "est. 1990".
NAME_SEPARATOR_PATTERN = (
    r'(?i)[()\[\]"/\\;\n](?: *(?:was|formerly)\b)?|\best\.? *[0-9]{4}'
)


def extract_company_name(sponsor: Column) -> Column:
    """Extract the company name, dropping brands and notes in parentheses, quotes or later lines."""
    company = regexp_replace(trim(sponsor), r'(?s)(?<=\S)\s*(\(|\s"|\n).*', "")
    return nullif(company, lit(""))


def name_key(company: Column) -> Column:
    """Normalize a name: lowercase it and strip accents, punctuation, spaces and legal suffixes."""
    accented = "".join(map(chr, LATIN_CODE_POINTS))
    unaccented = "".join(unicodedata.normalize("NFD", char)[0] for char in accented)
    normalized = regexp_replace(
        translate(lower(company), accented, unaccented), r"[\p{M}.]", ""
    )
    words = trim(regexp_replace(normalized, r"[^\p{L}\p{N}]+", " "))
    return nullif(
        regexp_replace(words, rf"( ({'|'.join(LEGAL_FORMS)}))+$| ", ""), lit("")
    )


def resolve_lines(sponsors: DataFrame, edits: DataFrame) -> DataFrame:
    """Resolve each sponsor list record and each upsert to a symbol and company.

    ``matched_by`` is the first rule that matches, or 'unmatched' if none does:

    * 'symbol': the record's own symbol, trimmed and uppercased.
    * 'listing': the majority symbol among records with the same local code and exchange.
    * 'name': the majority symbol of the company whose name matches a part of the sponsor name.
    * 'brand': the symbol of the only company whose brand or first word matches a name part.
    * 'code': the local code plus the majority symbol suffix for the exchange.
    * 'similar_name': the symbol of the only company whose name is one typo away.
    * 'similar_brand': the same for a brand, if the sponsor name has only one part. Brands are
      short, so this is the least reliable rule.

    Names whose parts match different companies, such as joint ventures, are ignored as ambiguous.
    """
    lines = materialize(_build_sponsor_lines(sponsors, edits))
    reference = _filter_lines_with_symbol(lines)
    candidates = HotKeys(lines, ["sponsor"]).join(
        _with_code_matches(lines, reference), _match_by_name(lines, reference), "left"
    )
    passthrough_columns = [
        "origin",
        "line_id",
        "constructor",
        "sponsor",
        "yfinance_ticker",
    ]
    return _select_best_matches(candidates, passthrough_columns, reference)


def resolve_leads(leads: DataFrame, sponsors: DataFrame, edits: DataFrame) -> DataFrame:
    """Resolve each lead as in ``resolve_lines``, by name only since leads have no ticker."""
    reference = _filter_lines_with_symbol(
        materialize(_build_sponsor_lines(sponsors, edits))
    )
    candidates = skew_join(leads, _match_by_name(leads, reference), ["sponsor"], "left")
    return _select_best_matches(candidates, leads.columns, reference)


def _filter_lines_with_symbol(lines: DataFrame) -> DataFrame:
    return lines.withColumn("symbol", col("by_symbol")).filter("symbol IS NOT NULL")


def _select_best_matches(
    candidates: DataFrame, passthrough_columns: Sequence[str], reference: DataFrame
) -> DataFrame:
    """Select each row's highest-priority symbol match and that company's most frequent name."""
    match_types = [
        kind for kind in MATCH_PRIORITY if f"by_{kind}" in candidates.columns
    ]
    matched = materialize(
        candidates.select(
            *passthrough_columns,
            coalesce(*[f"by_{kind}" for kind in match_types]).alias("proposed_symbol"),
            first_failed_rule(
                {kind: f"by_{kind} IS NOT NULL" for kind in match_types}
            ).alias("matched_by"),
            extract_company_name(col("sponsor")).alias("company"),
        )
    )
    canonical_names = (
        reference.filter("company IS NOT NULL")
        .groupBy("symbol", "company")
        .count()
        .groupBy(col("symbol").alias("proposed_symbol"))
        .agg(expr("min(struct(-count, company)).company AS usual_name"))
    )
    return (
        skew_join(matched, canonical_names, ["proposed_symbol"], "left")
        .withColumn("company", coalesce("usual_name", "company"))
        .drop("usual_name")
        .fillna("unmatched", "matched_by")
    )


def _with_code_matches(lines: DataFrame, reference: DataFrame) -> DataFrame:
    listings = _majority_vote(reference, ["code", "exchange"]).withColumnRenamed(
        "symbol", "by_listing"
    )
    suffix = expr(
        "if(startswith(symbol, code), substring(symbol, length(code) + 1), NULL)"
    )
    suffixes = _majority_vote(
        reference.withColumn("ending", suffix), ["exchange"], "ending"
    )
    with_listing = skew_join(lines, listings, ["code", "exchange"], "left")
    with_suffix = HotKeys(lines, ["exchange"]).join(with_listing, suffixes, "left")
    return with_suffix.withColumn("by_code", concat("code", "ending"))


def _match_by_name(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Return the candidate symbol from each name-based rule for every distinct ``sponsor``."""
    aliases = materialize(_build_aliases(reference))
    parts = materialize(_explode_name_parts(df.select("sponsor").distinct()))
    unmatched_names = (
        parts.select("name_key").distinct().join(aliases, "name_key", "left_anti")
    )
    alias_lookup = aliases.unionByName(_fuzzy_match_aliases(unmatched_names, aliases))
    matches_by_sponsor = skew_join(parts, alias_lookup, ["name_key"], "left").groupBy(
        "sponsor"
    )

    def unique_match(kind: str, *conflict_kinds: str) -> Column:
        symbol = when(col("kind").isin(kind, *conflict_kinds), col("symbol"))
        return when(
            ~has_multiple_values(symbol), F.min(when(col("kind") == kind, symbol))
        )

    return matches_by_sponsor.agg(
        unique_match("name").alias("by_name"),
        unique_match("brand", "name", "similar_name", "similar_brand").alias(
            "by_brand"
        ),
        unique_match("similar_name", "name", "brand").alias("by_similar_name"),
        when(count("*") == 1, unique_match("similar_brand")).alias("by_similar_brand"),
    )


def _explode_name_parts(df: DataFrame) -> DataFrame:
    """Explode ``sponsor`` into one row per company or brand name, each with a ``name_key``."""
    parts = df.withColumn("part", explode(split("sponsor", NAME_SEPARATOR_PATTERN)))
    return parts.withColumn("name_key", name_key(col("part"))).filter(
        "name_key IS NOT NULL"
    )


def _build_aliases(reference: DataFrame) -> DataFrame:
    """Build the (name_key, symbol, kind) lookup. Brands shared by companies get a null symbol."""
    names = _majority_vote(
        reference.withColumn("name_key", name_key(col("company"))), ["name_key"]
    )
    first_words = reference.select(
        substring_index("company", " ", 1).alias("sponsor"), "symbol"
    )
    brands = (
        _explode_name_parts(
            reference.select("sponsor", "symbol").union(first_words).distinct()
        )
        .groupBy("name_key")
        .agg(when(~has_multiple_values("symbol"), F.min("symbol")).alias("brand_of"))
    )
    return names.join(brands, "name_key", "full").selectExpr(
        "name_key",
        "coalesce(symbol, brand_of) AS symbol",
        "if(symbol IS NULL, 'brand', 'name') AS kind",
    )


def _build_sponsor_lines(sponsors: DataFrame, edits: DataFrame) -> DataFrame:
    text_columns = ["constructor", "sponsor", "ticker", "exchange", "yfinance_ticker"]
    upserts = (
        edits.filter("edit_kind = 'upsert'")
        .selectExpr("'edit'", "edit_id", *text_columns)
        .distinct()
    )
    lines = sponsors.selectExpr(
        "'list' AS origin", "line_no AS line_id", *text_columns
    ).union(upserts)
    return lines.withColumns(
        {
            "company": extract_company_name(col("sponsor")),
            "code": expr("nullif(upper(trim(ticker)), '')"),
            "by_symbol": expr("nullif(upper(trim(yfinance_ticker)), '')"),
        }
    )


def _majority_vote(
    df: DataFrame, keys: Sequence[str], value_column: str = "symbol"
) -> DataFrame:
    """Return the value held by more than half of each non-null key's rows, if there is one."""
    counts = (
        df.dropna(subset=list(keys))
        .groupBy(*keys, value_column)
        .agg(count("*").alias("n"))
    )
    most_frequent = counts.groupBy(*keys).agg(
        F.max(struct("n", value_column)).alias("leader"), F.sum("n").alias("total")
    )
    return most_frequent.filter("2 * leader.n > total").select(
        *keys, f"leader.{value_column}"
    )


def _fuzzy_match_aliases(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Fuzzy-match names to aliases, keeping names whose candidates all map to the same symbol."""
    min_max_aggs = [
        F.min("first").alias("first"),
        *[F.max(c).alias(c) for c in ("last", "kind")],
    ]
    alias_variants = _hash_deletion_variants(
        aliases.selectExpr("name_key", "kind", "symbol AS first", "symbol AS last")
    )
    candidates = _hash_deletion_variants(names).join(
        alias_variants.groupBy("variant").agg(*min_max_aggs), "variant"
    )
    unique_matches = (
        candidates.groupBy("name_key").agg(*min_max_aggs).filter("first = last")
    )
    return unique_matches.selectExpr(
        "name_key", "first AS symbol", "'similar_' || kind AS kind"
    )


def _hash_deletion_variants(names: DataFrame) -> DataFrame:
    """Explode each name into hashes of the full name and its single-character deletion variants."""
    variants = expr(
        "transform(sequence(0, length(name_key)), "
        "i -> xxhash64(left(name_key, i) || substring(name_key, i + 2)))"
    )
    eligible_names = names.filter(length("name_key") >= MIN_FUZZY_LENGTH)
    return eligible_names.withColumn("variant", explode(array_distinct(variants)))
