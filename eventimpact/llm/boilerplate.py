"""Remove boilerplate lines that a site repeats across many pages, such as menus and footers.

Line frequency is computed per host, so a sentence quoted once by many sites is kept, while a small
site's footer is removed. Lines are counted by hash with partial aggregation, and page text is
shuffled only once, by page. A host with most of the pages therefore causes no task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from eventimpact.llm.documents import text_or_empty
from eventimpact.llm.web import url_host
from eventimpact.operators.joins import skew_join
from eventimpact.scratch import materialize


def drop_boilerplate_lines(
    pages: DataFrame, max_ratio: float = 0.01, min_pages: int = 2
) -> DataFrame:
    """Drop lines that appear on more than ``max_ratio`` of their host's pages.

    The default ratio is low because a large site has many templates, each used on a small fraction
    of its pages. A line must also appear on at least ``min_pages`` pages, since even one page
    exceeds the ratio on a small host; the default exempts only lines found on a single page. Lines
    are trimmed before comparison and counted once per page.

    ``pages`` must have page_id, url and text; other columns are ignored. Returns page_id, url,
    host, text (the remaining lines, unchanged and in order), n_lines and n_dropped.

    Every row counts as a page, including duplicates. Lines exactly at the ratio, blank lines and
    all lines of pages without a host are kept. Null text is treated as empty, and long text is not
    truncated. Empty input produces no rows.
    """
    indexed_pages = materialize(
        pages.select(
            monotonically_increasing_id().alias("page"),
            "page_id",
            "url",
            url_host(col("url")).alias("host"),
            text_or_empty().alias("text"),
        )
    )
    all_lines = when(col("text") != "", split("text", "\n")).otherwise(array())
    trimmed_line = btrim("line", lit(" \t\r"))
    line_hashes = materialize(
        indexed_pages.filter("host IS NOT NULL")
        .select("page", "host", posexplode(all_lines).alias("number", "line"))
        .filter(trimmed_line != "")
        .select("page", "host", "number", xxhash64(trimmed_line).alias("line_hash"))
    )

    repeated_lines = materialize(
        line_hashes.groupBy("host", "line_hash")
        .agg(count_distinct("page").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    host_totals = indexed_pages.groupBy("host").agg(count("*").alias("host_pages"))
    boilerplate = (
        skew_join(repeated_lines, host_totals, ["host"])
        .filter(col("n_pages") / col("host_pages") > max_ratio)
        .select("host", "line_hash")
    )
    dropped_lines = skew_join(line_hashes, boilerplate, ["host", "line_hash"])
    dropped_lines = dropped_lines.groupBy("page").agg(
        collect_list("number").alias("dropped")
    )

    indices = transform("lines", lambda _, idx: idx)
    retained_lines = transform(
        array_except(indices, "dropped"), lambda idx: get("lines", idx)
    )
    return (
        indexed_pages.join(dropped_lines, "page", "left")
        .withColumns({"lines": all_lines, "dropped": coalesce("dropped", array())})
        .select(
            "page_id",
            "url",
            "host",
            array_join(retained_lines, "\n").alias("text"),
            size("lines").cast("bigint").alias("n_lines"),
            size("dropped").cast("bigint").alias("n_dropped"),
        )
    )
