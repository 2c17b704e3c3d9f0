"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is
the cumulative word count of its queue, including that document, divided by the source's target
weight. Merging the queues by finish time keeps every source close to its target share throughout
the stream, so it can be truncated at any budget. Running totals are computed over range partitions,
so neither a large source nor the full stream is processed by a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
)

from eventimpact.errors import InvalidArgumentError
from eventimpact.llm.documents import (
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from eventimpact.operators.joins import null_safe_join, skew_join
from eventimpact.operators.ordering import with_row_number, with_running_total
from eventimpact.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_round_robin_weights(docs: DataFrame, max_weight: int = 3) -> DataFrame:
    """Assign weights 1 to ``max_weight`` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_row_number(sources, [], [asc_nulls_last("source")], "place", "bigint")
    return ranked.select(
        "source", ((col("place") - 1) % max_weight + 1).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled, given ``weights`` (source, weight).

    The budget is ``budget_share`` of the total word count. It is allocated to sources by weight,
    capped at ``max_passes`` times each source's word count, with any excess redistributed to the
    others. Documents are never split: the mix ends before the first that would exceed the budget.

    Returns key, doc_id, source, size (word count), source_size, target (the source's word budget),
    taken (words sampled, including repeats) and starts (each copy's word offset in the mix).

    A null source is treated as a regular source. Sources without a positive weight are not sampled,
    and a source with multiple weights uses the largest. Null texts and texts without words are
    never sampled. Rows are deduplicated by doc_id and text, keeping the minimum source. Other
    columns are ignored. The result is deterministic for the same rows and ``seed``; ties in finish
    time are broken by source. A text much longer than its source's target blocks that source's
    queue. Empty input returns no rows.
    """
    if max_passes < 1 or budget_share < 0:
        raise InvalidArgumentError(
            "a mix needs at least one pass and a budget that is not negative"
        )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    row_sizes = docs.select(
        document_key().alias("key"), word_count.alias("size"), "source"
    )
    doc_sizes = materialize(
        row_sizes.groupBy("key", "size").agg(F.min("source").alias("source"))
    )
    budget = budget_share * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
    targets = _allocate_source_budgets(doc_sizes, weights, budget, max_passes)
    docs_with_targets = skew_join(doc_sizes, targets, ["source"])

    pass_number = explode(sequence(lit(1), lit(max_passes)))
    queued = docs_with_targets.filter("size > 0 AND target > 0").withColumn(
        "pass", pass_number
    )
    shuffle_order = ["pass", xxhash64("key", "pass", lit(seed)), "key"]
    running_totals = with_running_total(
        queued, ["source"], shuffle_order, col("size"), "served"
    )
    finish_time = col("served") / (col("target") / budget)
    scheduled = running_totals.select(
        "key", "source", "size", finish_time.alias("finish")
    )
    stream = with_running_total(scheduled, [], ["finish", "source"], col("size"), "end")
    start_offsets = array_sort(collect_list(col("end") - col("size"))).alias("starts")
    sampled = stream.filter(col("end") <= budget).groupBy("key").agg(start_offsets)

    plan = docs_with_targets.join(sampled, "key", "left")
    plan = plan.withColumn("starts", coalesce("starts", array()))
    n_sampled_words = (col("size") * size("starts")).alias("taken")
    return plan.select(
        "key",
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "starts",
    )


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, each repeated as many times as ``plan_mix`` samples it."""
    plan = plan_mix(docs, weights, **options)
    return select_documents_by_key(
        docs, plan.filter("taken > 0"), copies=size("starts")
    )


def _allocate_source_budgets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Allocate the budget by water-filling and return each source's size and target.

    A target is the source's weight times a shared level, limited by its cap. Each iteration fixes
    saturated sources at their caps and redistributes the remaining budget among the others. The
    level increases monotonically and converges once no more sources become saturated.
    """
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    sources = null_safe_join(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        valid_weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        ),
        ["source"],
        "left",
    )
    sources = materialize(sources.fillna(0.0, "weight"))
    cap = col("source_size") * max_passes
    weight = col("weight")
    level = 0.0
    while True:
        is_saturated = weight * level >= cap
        remaining_budget = budget - F.sum(when(is_saturated, cap).otherwise(0))
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_saturated, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = least(cap.cast("double"), weight * level)
    return sources.select("source", "source_size", target.alias("target"))
