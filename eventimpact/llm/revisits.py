"""Reconstruct full responses from the "not modified" revisit records of a web archive.

A crawler stores no payload for a 304 response. The payload is taken from the latest earlier full
response for the same canonical URL, provided the cache validators match. The stored headers are
then updated from the 304, as in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4).

The as-of join sorts captures without their payloads and uses range partitioning, so a URL captured
millions of times is spread across tasks. Payloads are shuffled only once, in the final join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    expr,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    split,
    struct,
    transform,
    when,
)

from eventimpact.llm.web import canonical_url
from eventimpact.operators.joins import skew_join
from eventimpact.operators.ordering import with_running_max
from eventimpact.scratch import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Connection-specific headers, which are never stored.
HOP_BY_HOP_HEADERS = [
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
]
# Headers that describe the stored payload, which a response without a body can't change.
PAYLOAD_HEADERS = [
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit in ``records``, as returned by ``warc.read_warc``.

    Returns one row per revisit with record_id, url, canonical_url, captured_at, outcome,
    original_id and original_at, plus the merged headers and payload when the outcome is "resolved".
    The other outcomes are:

    - "validator_mismatch": the latest earlier response is a different version. There is no
      fallback to older responses.
    - "no_validator": the revisit has validators, but the response has none of the same type.
    - "no_earlier_response": there is no strictly earlier response with status 200.
    - "unusable": the revisit's URL or date is null or cannot be parsed.

    The first validator present on both records is compared: ETag, then payload digest, then
    Last-Modified. A revisit without validators is assumed to match. Ties between responses with the
    same timestamp are broken by the largest record id. Duplicate revisits produce duplicate rows;
    duplicate responses don't. Other columns are ignored. Payloads are returned intact regardless of
    size, null headers are treated as empty, and input without revisits returns no rows.
    """
    is_revisit = (lower("record_type") == "revisit") & coalesce(
        col("profile").contains(NOT_MODIFIED_PROFILE), col("status") == 304
    )
    is_full_response = (lower("record_type") == "response") & (col("status") == 200)
    captures = materialize(
        records.filter(is_revisit | is_full_response).select(
            monotonically_increasing_id().alias("capture"),
            is_revisit.alias("is_revisit"),
            "record_id",
            "url",
            canonical_url(col("url")).alias("canonical_url"),
            _parse_utc_timestamp(col("date")).alias("captured_at"),
            _extract_validators().alias("validators"),
            coalesce("headers", array()).alias("headers"),
            "payload",
        )
    )

    is_usable = col("canonical_url").isNotNull() & col("captured_at").isNotNull()
    candidate = struct("captured_at", "record_id", "validators", "capture")
    # Revisits sort before responses with the same timestamp, so only strictly earlier ones match.
    sort_cols = ["captured_at", desc("is_revisit"), "capture"]
    timeline = with_running_max(
        captures.withColumn("headers", expr("if(is_revisit, headers, NULL)")).drop(
            "payload"
        ),
        ["canonical_url"],
        sort_cols,
        when(is_usable & ~col("is_revisit"), candidate),
        "original",
    )
    outcome = (
        when(~is_usable, "unusable")
        .when(col("original").isNull(), "no_earlier_response")
        .otherwise(_compare_validators(col("validators"), col("original.validators")))
    )
    source_capture_id = when(col("outcome") == "resolved", col("original.capture"))
    revisits = materialize(
        timeline.filter("is_revisit")
        .withColumn("outcome", outcome)
        .withColumn("source", coalesce(source_capture_id, "capture"))
    )

    responses = captures.filter("NOT is_revisit").selectExpr(
        "capture AS source", "headers AS stored_headers", "payload"
    )
    return skew_join(revisits, responses, ["source"], "left").select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.captured_at").alias("original_at"),
        _merge_headers(col("stored_headers"), col("headers")).alias("headers"),
        "payload",
    )


def _parse_utc_timestamp(date: Column) -> Column:
    """Parse dates that have an explicit UTC offset, as archive dates do.

    Other dates return null, since their value would depend on the session time zone.
    """
    return when(date.rlike(r"T.*(?:Z|[+-][0-9:]+)$"), date.try_cast("timestamp"))


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _extract_validators() -> Column:
    return struct(
        get(_get_header_values(col("headers"), "etag"), 0).alias("etag"),
        lower("payload_digest").alias("digest"),
        get(_get_header_values(col("headers"), "last-modified"), 0).alias("modified"),
    )


def _compare_validators(new: Column, stored: Column) -> Column:
    """Return the outcome of comparing a revisit's validators with the stored ones.

    A strong ETag requires an exact match; a weak ETag also matches its strong form.
    """
    weak_etag = concat(lit("W/"), stored["etag"])
    etag_matches = (new["etag"] == stored["etag"]) | (new["etag"] == weak_etag)
    is_match = coalesce(
        etag_matches, *[new[field] == stored[field] for field in ("digest", "modified")]
    )
    has_no_validators = coalesce(new["etag"], new["digest"], new["modified"]).isNull()
    return (
        when(is_match | has_no_validators, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("no_validator")
    )


def _merge_headers(stored: Column, new: Column) -> Column:
    """Upsert the permitted new headers into the stored ones, placing the new headers last."""
    connection_options = lower(array_join(_get_header_values(new, "connection"), ","))
    excluded_names = concat(
        lit(HOP_BY_HOP_HEADERS + PAYLOAD_HEADERS), split(connection_options, r"\s*,\s*")
    )
    updated_names = array_except(
        transform(new["name"], lambda name: lower(name)), excluded_names
    )

    def merge(names: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return array_contains(names, lower(header["name"]))

        return concat(
            F.filter(stored, lambda h: ~is_updated(h)), F.filter(new, is_updated)
        )

    # Wrap the names in a one-element array so they are evaluated once, not once per header.
    return transform(array(array_compact(updated_names)), merge)[0]
