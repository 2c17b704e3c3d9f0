"""Document-level toxicity scoring with a recurrent network trained on labelled documents."""

from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from eventimpact.llm import arrays
from eventimpact.llm.documents import KEY_FIELD, select_keyed_texts, text_or_empty
from eventimpact.llm.recurrent import (
    BATCH_SIZE,
    EncodedBatch,
    Network,
    NetworkConfig,
    sigmoid,
    train,
)
from eventimpact.scratch import materialize


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 2000,
    max_bytes: int = 32 << 20,
    steps: int = 240,
    config: NetworkConfig = NetworkConfig(),
    seed: int = 0,
) -> Network:
    """Train a classifier on a sample of the documents in ``labels`` (doc_id, toxic 0 or 1).

    The sample is deterministic, with at most ``max_per_label`` distinct texts per label and
    ``max_bytes`` in total. Texts that exceed the remaining budget are skipped, not truncated.
    Training runs for about ``steps`` minibatches. Null labels and ids are ignored, and a text with
    conflicting labels counts as toxic. With no labels, all texts get the same score below 0.5.
    """
    texts, targets = _sample_training_data(docs, labels, max_per_label, max_bytes, seed)
    order = np.random.default_rng(seed).permutation(len(texts))
    batches = [
        order[start : start + BATCH_SIZE] for start in range(0, len(order), BATCH_SIZE)
    ]
    return train(
        [(EncodedBatch(texts.take(b), config), targets[b]) for b in batches],
        config,
        steps,
        seed,
    )


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """Return each row's doc_id, score (0 to 1) and worst_word (start of the top-scoring window).

    Scoring uses only the text, read in full in overlapping windows. Null texts and texts without
    words are scored as an empty window. Ties resolve to the first window. Duplicate rows get
    identical results, other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _predict_toxicity(network).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(docs: DataFrame, network: Network, threshold: float = 0.5) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return docs.filter(_predict_toxicity(network)["score"] < threshold)


def _predict_toxicity(network: Network) -> Column:
    @arrow_udf("score double, worst_word bigint")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores, window_starts = [], []
        for batch in arrays.split_batches([pa.record_batch({"text": texts})]):
            inputs = EncodedBatch(batch["text"], network.shape)
            logits, top_windows = network.worst_windows(inputs)
            scores.append(sigmoid(logits.astype(float)))
            window_starts.append(inputs.start[top_windows])
        fields = [np.concatenate(scores), np.concatenate(window_starts)]
        return pa.StructArray.from_arrays(fields, ["score", "worst_word"])

    return score_texts(text_or_empty())


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_per_label: int, max_bytes: int, seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Return sampled texts and labels. Sample on keys and sizes, then fetch only the chosen texts."""
    texts = select_keyed_texts(docs)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    candidates = materialize(
        texts.select("key", "key.*", octet_length("text").alias("n_bytes"))
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("text_hash", "n_bytes")
        .agg(F.min("key").alias("key"), F.max("toxic").alias("toxic"))
    )
    sample_order = [xxhash64("text_hash", lit(seed)), "n_bytes"]
    rows_by_label = [
        candidates.filter(f"toxic = {label}").orderBy(sample_order).take(max_per_label)
        for label in (0, 1)
    ]
    selected, remaining_bytes = [], max_bytes
    for row in chain.from_iterable(zip_longest(*rows_by_label)):
        if row and row.n_bytes <= remaining_bytes:
            selected.append((row.key, row.toxic, len(selected)))
            remaining_bytes -= row.n_bytes
    sample_keys = docs.sparkSession.createDataFrame(
        selected, f"{KEY_FIELD}, toxic int, number int"
    )
    sample = texts.join(broadcast(sample_keys), "key").drop("key").distinct().toArrow()
    sample = sample.sort_by("number")
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy()
