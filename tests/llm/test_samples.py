"""Tests for the named corpus queries on the sample tables and for the end-to-end pipeline."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from eventimpact.llm import queries
from eventimpact.llm.token_files import default_tokenizer_file
from tests.llm.corpus import documents, generate_text
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.support import assert_same_table

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def read_parquet_rows(path, *columns):
    return list(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))


def write_input_tables(spark, data_dir, rows, labels, benchmark_items):
    documents(spark, rows, DOCS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    documents(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    documents(spark, benchmark_items, "item_id int, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_contamination_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            queries.benchmark_contamination_sql()
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_contamination(spark, str(data_dir)), expected)


def test_repeated_substrings_match_brute_force(spark, data_root):
    rows = read_parquet_rows(data_root / "sf0.001/documents.parquet", "doc_id", "text")
    expected = {
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_remove_repeats(
            rows, 50
        )
    }
    assert (
        set(queries.repeated_substrings(spark, f"{data_root}/sf0.001").collect())
        == expected
    )


def test_toxicity_is_accurate_on_held_out_labels(spark, data_root):
    labels = dict(
        read_parquet_rows(data_root / "sf0.1/labels.parquet", "doc_id", "toxic")
    )
    scores = (
        queries.toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .collect()
    )
    confusion_matrix = Counter(
        (labels[r.doc_id], r.predicted) for r in scores if r.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[0, 0] / (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0.98
    )


def test_pipeline_applies_every_stage(spark, rng, tmp_path):
    benchmark_text = generate_text(rng, 20)
    clean_rows = [
        (n, generate_text(rng, 40), "big" if n < 290 else "small") for n in range(300)
    ]
    # "grobnak" is an insult made up for the test.
    toxic_rows = [
        (n, f"{generate_text(rng, 20)} grobnak {generate_text(rng, 20)}", "small")
        for n in range(300, 380)
    ]
    rows_to_drop = [
        (400, clean_rows[295][1], "small"),
        (401, f"{generate_text(rng, 30)} {benchmark_text}", "small"),
    ]
    edge_cases = [
        (402, None, "small"),
        (403, "", "small"),
        clean_rows[299],
        (None, generate_text(rng, 40), "small"),
    ]
    labels = [(n, int(n >= 300)) for n in range(370)]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        clean_rows + toxic_rows + rows_to_drop + edge_cases,
        labels,
        [(1, benchmark_text)],
    )
    index = sorted(
        corpus_pipeline.run(spark, data_dir).collect(), key=lambda row: row.start
    )

    # The small source is capped at three passes over its 11 documents; the big one fills the rest.
    doc_counts = Counter(row.doc_id for row in index)
    assert [doc_counts.pop(doc_id) for doc_id in [*range(290, 300), None]] == [3] * 11
    assert (len(doc_counts), set(doc_counts.values())) == (301 - 33, {1}) and max(
        doc_counts
    ) < 290
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    ids = np.array(tokenizer.encode(clean_rows[index[0].doc_id][1]).ids + [2], "<u4")
    assert index[0][1:] == (0, len(ids), zlib.crc32(ids)) and index[1].start == len(ids)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
