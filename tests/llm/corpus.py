"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = ["ka", "lo", "mi", "ter", "on", "ça", "ü", "ben", "shi", "ro", "ña", "ud"]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "_key",
    "_place",
    "chunk",
    "score",
    "size",
    "fingerprint",
    "start",
    "label",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, rows, schema: str = DOCS_SCHEMA):
    """Create a DataFrame from rows, adding columns that collide with the operators' internal ones."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    df = spark.createDataFrame(table).coalesce(2)
    return df.selectExpr(
        "*", *[f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    )
