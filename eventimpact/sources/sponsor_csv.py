"""Read and write the manually maintained sponsor list as Excel-style UTF-8 CSV with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, nullif
from pyspark.sql.types import StructType

from eventimpact.sources.schemas import SOURCE_SCHEMAS

SPONSOR_TEXT_COLUMNS = [
    "constructor",
    "sponsor",
    "ticker",
    "exchange",
    "yfinance_ticker",
    "currency",
]

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Values may span lines. A mismatched header or a malformed record fails the read.
CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def write_sponsor_csv(sponsors: DataFrame, path: str) -> None:
    """Write the sponsor list as CSV to a new directory."""
    sponsors.select("line_no", *SPONSOR_TEXT_COLUMNS).write.options(
        **CSV_DIALECT, quoteAll="true"
    ).csv(path)


def read_sponsor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the sponsor list as strings to preserve codes such as '0012345', '1E5' and 'NA'.

    Empty strings become null. If ``line_no`` is missing, it is generated and increases
    monotonically within each file.
    """
    header = spark.read.text(path).first()
    has_line_no = header is None or "line_no" in header.value
    schema = StructType.fromDDL(SOURCE_SCHEMAS["sponsors"])
    sponsors = (
        spark.read.options(**CSV_READ_OPTIONS)
        .schema(schema if has_line_no else schema[1:])
        .csv(path)
    )
    line_no = col("line_no") if has_line_no else monotonically_increasing_id() + 1
    text_columns = [nullif(name, lit("")).alias(name) for name in SPONSOR_TEXT_COLUMNS]
    return sponsors.select(line_no.alias("line_no"), *text_columns)
