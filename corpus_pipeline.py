"""From raw documents to compressed token ids: filter, deduplicate, decontaminate, mix, encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR TOKEN_DIR

The data directory holds the Parquet tables documents, labels and benchmark. Each stage's output is
materialized in the shared directory, so losing an executor recomputes only part of one stage.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventimpact.llm.decontamination import drop_contaminated
from eventimpact.llm.mixing import mix_documents, assign_round_robin_weights
from eventimpact.llm.queries import export_tokens, read_table, train_toxicity_network
from eventimpact.llm.simhash import drop_near_duplicates
from eventimpact.llm.toxicity import drop_toxic
from eventimpact.scratch import new_scratch_dir, temporary_scratch
from eventimpact.settings import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a network trained on the labels table.

    Each row is scored independently on its full text, with null treated as empty. If there are no
    labels, all rows are kept.
    """
    return drop_toxic(docs, train_toxicity_network(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Exact duplicates are removed too, and texts without words form one group. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item.

    The full text of each row is searched. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; an upsampled document appears in two or three rows.

    Null is a separate source, texts without words are dropped, and duplicate input rows count once.
    """
    return mix_documents(docs, assign_round_robin_weights(docs))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids and return the index read back from the output files.

    Duplicate rows are all written, consecutively. A null text produces only the end token.
    """
    return export_tokens(docs, token_dir)


PIPELINE_STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents. Token files go to ``token_dir`` or a scratch directory.

    Every stage but the last preserves all columns, regardless of name. Empty input produces empty
    output.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, encode) = PIPELINE_STAGES
    for name, stage in cleaning_stages:
        path = new_scratch_dir(spark, name)
        with temporary_scratch():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return encode(spark, docs, sf_dir, token_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("token_dir", help="a new folder for the token files")
    args = parser.parse_args()
    with temporary_scratch():
        index = run(build_session(), args.data_dir, args.token_dir)
        index.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
