"""Predict from a team's finishing position whether its sponsor's next close will be higher."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, lit

from eventimpact.models.keys import MART_KEY
from eventimpact.models.mart import filter_non_null_changes
from eventimpact.scratch import materialize
from eventimpact.store import Store, Table

log = logging.getLogger(__name__)

HOLDOUT_START = date(2025, 7, 1)
MIN_PROBABILITY = 1e-12

DIRECTION_REPORT = Table(
    "direction_report",
    "model_path string, holdout_start date, n_held_out bigint, log_loss double",
)


def fit_direction_model(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on log position. Return None unless both classes are present.

    Identical examples are aggregated into one weighted row to keep optimizer iterations cheap.
    """
    weighted_examples = materialize(
        examples.groupBy("best_position", "went_up").count()
    )
    if weighted_examples.select("went_up").distinct().count() < 2:
        return None
    train_df = _with_features(weighted_examples).withColumn(
        "label", col("went_up").cast("double")
    )
    return LogisticRegression(family="binomial", weightCol="count").fit(train_df)


def with_probability(model: LogisticRegressionModel | None, df: DataFrame) -> DataFrame:
    """Add the probability ``p_up``, clipped away from 0 and 1, or 0.5 if there is no model."""
    if model is None:
        return df.withColumn("p_up", lit(0.5))
    probability = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
    )
    scored = model.transform(_with_features(df))
    return scored.select(*df.columns, clipped.alias("p_up"))


def backtest_direction(
    store: Store, mart: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train on races before ``holdout_start``, save and reload the model, and score the holdout.

    The model path and holdout log loss are written to the store's report table.
    """
    examples = (
        filter_non_null_changes(mart)
        .filter("best_position >= 1")
        .selectExpr(*MART_KEY, "best_position", "price_change_pct > 0 AS went_up")
    )
    is_holdout = col("race_date") >= holdout_start
    model = fit_direction_model(examples.filter(~is_holdout))
    model_path = None
    with store.update() as transaction:
        if model is not None:
            model_path = transaction.new_folder("direction_model").path
            model.save(model_path)
            model = LogisticRegressionModel.load(model_path)
        scored = with_probability(model, examples.filter(is_holdout)).drop(
            "best_position"
        )
        metrics = scored.selectExpr(
            "count(*) AS n_held_out",
            "-avg(ln(if(went_up, p_up, 1 - p_up))) AS log_loss",
        ).first()
        report = {
            "model_path": model_path,
            "holdout_start": holdout_start,
            **metrics.asDict(),
        }
        transaction.replace_with_row(DIRECTION_REPORT, report)
    log.info("log loss %s on %d held-out rows", metrics.log_loss, metrics.n_held_out)
    return scored


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(F.log("best_position"))))
