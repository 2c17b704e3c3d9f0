"""Column functions for crawled pages: host parsing, URL canonicalization and text extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    transform,
    when,
)

# Captures scheme, host, port, path and query (RFC 3986). Allows the angle brackets in older archives.
URL_PATTERN = (
    r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:>\s]+)"
    r"(?::([0-9]*))?([^?#>\s]*)(?:\?([^#>\s]*))?"
)
DEFAULT_PORTS = ["http:80", "https:443"]
# Tracking parameters identify the traffic source and do not affect page content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(?:utm_[a-z]+|gclid|fbclid)(?:=|$)"

# Comments and non-rendered elements. If unclosed, they match to the end of the input.
HIDDEN_CONTENT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|title|template|noscript)\b.*?(?:</\1\s*>|\z))"
# The HTML elements that start a new line.
BLOCK_TAG_PATTERN = (
    r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form"
    r"|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^<>]*+>"
)
TAG_PATTERN = r"<[A-Za-z/!?][^<>]*+>"
# The most common HTML entities. The ampersand comes last to avoid double decoding.
HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def url_host(url: Column) -> Column:
    """Return the lowercase host without a trailing dot, or null if the URL is not absolute."""
    return nullif(rtrim(lower(regexp_extract(url, URL_PATTERN, 2)), lit(".")), lit(""))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not absolute.

    Lowercases scheme and host, drops userinfo, default port, fragment and tracking parameters, and
    sorts the other parameters. An empty path becomes "/". Path case and trailing slash are preserved.
    """
    scheme, port, path, query = (
        regexp_extract(url, URL_PATTERN, group) for group in (1, 3, 4, 5)
    )
    scheme = lower(scheme)
    is_default_port = (port == "") | concat_ws(":", scheme, port).isin(DEFAULT_PORTS)
    parameters = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat(
        scheme,
        lit("://"),
        url_host(url),
        when(is_default_port, "").otherwise(concat(lit(":"), port)),
        concat_ws("?", when(path == "", "/").otherwise(path), query),
    )


def visible_text(html: Column) -> Column:
    """Extract visible text with one line per block element and no blank lines. Preserves nulls."""
    text = regexp_replace(
        regexp_replace(html, HIDDEN_CONTENT_PATTERN, ""), BLOCK_TAG_PATTERN, "\n"
    )
    text = regexp_replace(text, TAG_PATTERN, "")
    for entity, character in HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    lines = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return array_join(array_remove(lines, ""), "\n")
