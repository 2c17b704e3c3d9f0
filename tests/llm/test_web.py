"""Hand-computed test cases for URL canonicalization, text extraction and boilerplate removal."""

from collections import Counter

from pyspark.sql.functions import col, lit

from eventimpact.llm.boilerplate import drop_boilerplate_lines
from eventimpact.llm.web import canonical_url, visible_text
from tests.llm.corpus import documents

PAGES_SCHEMA = "page_id bigint, url string, text string"


def apply_column_function(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "value string").coalesce(
        1
    )
    return dict(df.select("value", function(col("value"))).collect())


def collect_cleaned_pages(spark, rows):
    pages_df = documents(spark, rows, PAGES_SCHEMA).withColumns(
        {"host": lit(1), "page": lit(1)}
    )
    result = drop_boilerplate_lines(pages_df, max_ratio=0.3, min_pages=2).collect()
    return Counter(
        (row.page_id, row.text, row.n_lines, row.n_dropped) for row in result
    )


def test_canonical_urls(spark):
    cases = {
        "HTTP://Ann@Site.Example.:80/A/?b=2&utm_source=x&a=1#top": "http://site.example/A/?a=1&b=2",
        "<https://site.example:443>": "https://site.example/",
        "https://site.example:80?gclid=1": "https://site.example:80/",
        "http://[::1]:8080/x": "http://[::1]:8080/x",
        "/relative": None,
        "": None,
        None: None,
    }
    assert apply_column_function(spark, canonical_url, cases) == cases


def test_visible_text(spark):
    cases = {
        '<title>T</title><script>a="</p>"</script><P>One <b>bold</b><br> two </p>': "One bold\ntwo",
        "<!-- <p>gone</p> --><li>1 &lt; 2 &amp;lt; 3</li>a < b<style>x": "1 < 2 &lt; 3\na < b",
        None: None,
    }
    assert apply_column_function(spark, visible_text, cases) == cases


def test_boilerplate_ratio_is_computed_per_host(spark, as_on_a_cluster):
    # "Menu" is on all ten pages of the first host, "Sale" on four and "Tip" on exactly 30%.
    extra_lines = [" Sale\nSale\t"] * 4 + ["Tip\nTip"] * 3 + ["\n"] * 3
    rows = [
        (n, f"http://A.example/{n}", f"Menu\nown {n}\n{x}")
        for n, x in enumerate(extra_lines)
    ]
    rows += [
        (20 + n, "https://b.example/", "Menu" if n == 0 else f"b{n}") for n in range(5)
    ]
    expected = [(n, f"own {n}", 4, 3) for n in range(4)]
    expected += [(n, f"own {n}\n{extra_lines[n]}", 4, 1) for n in range(4, 10)]
    expected += [(page_id, text, 1, 0) for page_id, _, text in rows[10:]]
    assert collect_cleaned_pages(spark, rows) == Counter(expected)


def test_default_thresholds_remove_boilerplate_from_small_and_large_hosts(spark):
    # Host page count -> {shared line: number of pages containing it}.
    hosts = {
        1: {"Footer": 1},
        2: {"Footer": 2},
        3: {"Footer": 3, "Sale": 2, "Tip": 1},
        10: {"Footer": 10, "Sale": 4, "Tip": 1},
        300: {"Footer": 300, "Sale": 4, "Tip": 3, "Quote": 2},
    }
    rows, expected = [], {}
    for host_size, shared_lines in hosts.items():
        for n in range(host_size):
            lines = [
                f"own {n}",
                *(line for line, n_pages in shared_lines.items() if n < n_pages),
            ]
            retained_lines = [
                line
                for line in lines
                if host_size == 1 or line not in ("Footer", "Sale")
            ]
            expected[len(rows)] = (
                "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
            rows.append(
                (len(rows), f"http://site{host_size}.example/{n}", "\n".join(lines))
            )
    result = drop_boilerplate_lines(documents(spark, rows, PAGES_SCHEMA)).collect()
    assert {row.page_id: (row.text, row.n_dropped) for row in result} == expected


def test_edge_case_pages(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [(1, "http://one.example", "only\npage"), (2, None, "x"), (3, "junk", "x")]
    rows += [(None, "http://c.example", None), (4, "http://c.example", "")]
    rows += [(5, "http://d.example", long_text)] * 2 + [
        (6, "http://d.example", f"new\n{long_text}")
    ]
    assert collect_cleaned_pages(spark, rows) == Counter(
        [
            (1, "only\npage", 2, 0),
            (2, "x", 1, 0),
            (3, "x", 1, 0),
            (None, "", 0, 0),
            (4, "", 0, 0),
        ]
        + [(5, "", 30_000, 30_000)] * 2
        + [(6, "new", 30_001, 30_000)]
    )
    assert not collect_cleaned_pages(spark, [])
