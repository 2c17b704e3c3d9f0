"""Queries that run each corpus operator on a full table in a data directory, with default settings."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from eventimpact.llm.boilerplate import drop_boilerplate_lines
from eventimpact.llm.decontamination import find_contamination
from eventimpact.llm.mixing import plan_mix, assign_round_robin_weights
from eventimpact.llm.multi_index import MultiIndex
from eventimpact.llm.pii import DISCOVERED_KIND, SEED_FORMATS, find_personal_data
from eventimpact.llm.recurrent import Network
from eventimpact.llm.repeats import remove_repeated_substrings
from eventimpact.llm.simhash import group_by_simhash
from eventimpact.llm.token_files import read_tokens, write_tokens
from eventimpact.llm.toxicity import fit_toxicity, score_toxicity
from eventimpact.llm.web import visible_text
from eventimpact.scratch import new_scratch_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_by_simhash(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and return an index of the files' contents."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def export_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files, by default to a scratch directory, and index them by reading them back."""
    path = path or new_scratch_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path)
    stored_tokens = read_tokens(docs.sparkSession, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a network trained without the 20% holdout's labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_network(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def train_toxicity_network(docs: DataFrame, data_dir: str) -> Network:
    """Train on the labels in ``data_dir``, holding out 20% of the ids for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_contamination_sql() -> str:
    """Return independent DuckDB reference SQL for ``benchmark_contamination``, run only by tests."""
    return (
        resources.files(__package__)
        .joinpath("sql/benchmark_contamination.sql")
        .read_text()
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's emails, IP addresses, cards, phones and bootstrapped identifiers."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    seed_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, SEED_FORMATS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with round-robin source weights of 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_round_robin_weights(docs))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return MultiIndex(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and drop boilerplate lines repeated across its site."""
    pages = read_table(spark, data_dir, "pages")
    return drop_boilerplate_lines(pages.withColumn("text", visible_text(col("html"))))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure substrings of 50+ bytes duplicated from earlier documents and hash the remaining text."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
