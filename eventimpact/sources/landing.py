"""Read source tables from files or directories named ``<table>.parquet``, ``.json`` or ``.csv``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from eventimpact.errors import MissingTableError
from eventimpact.files import Location
from eventimpact.sources.schemas import SOURCE_SCHEMAS
from eventimpact.sources.sponsor_csv import CSV_READ_OPTIONS, read_sponsor_csv

# Formats in order of preference. JSON and CSV timestamps without an offset are parsed as UTC.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "csv": {**CSV_READ_OPTIONS, "timeZone": "UTC"},
}


class Source(NamedTuple):
    """The name, file format and location of a source table."""

    name: str
    format: str
    location: Location

    def load(self, streaming: bool = False, **options) -> DataFrame:
        """Read the table with its declared schema."""
        spark = self.location.spark
        reader = (spark.readStream if streaming else spark.read).schema(
            SOURCE_SCHEMAS[self.name]
        )
        reader = reader.format(self.format).options(
            **FORMAT_OPTIONS[self.format], **options
        )
        return reader.load(self.location.path)


def find_source(spark: SparkSession, data_dir: str, name: str) -> Source:
    for file_format in FORMAT_OPTIONS:
        location = Location(spark, f"{data_dir}/{name}.{file_format}")
        if location.exists():
            return Source(name, file_format, location)
    raise MissingTableError(
        f"{data_dir} has no table {name} as {' or '.join(FORMAT_OPTIONS)}"
    )


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, using the first available file format."""
    source = find_source(spark, data_dir, name)
    if (name, source.format) == ("sponsors", "csv"):
        return read_sponsor_csv(spark, source.location.path)
    return source.load()
