"""Restatement of previously loaded races after edits to the sponsor list."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from eventimpact.dataset import Dataset
from eventimpact.models.keys import HISTORY_KEY, TEAM_DATE_KEY
from eventimpact.models.mart import get_history_closes
from eventimpact.models.requests import window_bars
from eventimpact.models.staging import to_raw_prices, stage_prices, stage_results
from eventimpact.models.tables import (
    MISSING_PRICES,
    RAW_PRICES,
    RAW_RESULTS,
    STAGED_PRICES,
)
from eventimpact.operators.joins import HotKeys
from eventimpact.plans.prices import delete_prices
from eventimpact.plans.transform import refresh_models
from eventimpact.scratch import run_concurrently, materialize, temporary_scratch
from eventimpact.sponsors.edits import (
    REJECTED_EDITS,
    validate_edits,
    get_effective_edits,
)
from eventimpact.store import Table

RESTATEMENTS = Table(
    "restated_histories",
    "ticker string, constructor string, race_date date, edit_id bigint, outcome string, "
    "n_rows bigint, price_change_pct double",
)


def restate_sponsorships(data: Dataset) -> DataFrame:
    """Delete prices for ended sponsorships and backfill started ones, as of each race date.

    Returns the change log rows written by this run: one per 'removed' or 'added' price history,
    with its row count and its price change before the removal or after the addition.
    """
    with data.store.update() as txn, temporary_scratch():
        team_dates = (
            stage_results(txn.read(RAW_RESULTS))
            .accepted.select(TEAM_DATE_KEY)
            .distinct()
        )
        effective_edits = materialize(
            get_effective_edits(team_dates, data.teams, data.sponsor_edits)
        )
        stored_histories = _summarize_histories(
            txn.read(RAW_PRICES, STAGED_PRICES.partitions_of(effective_edits))
        )
        comparison_df = materialize(
            effective_edits.join(stored_histories, HISTORY_KEY, "left")
        )
        removed_histories = comparison_df.filter("edit_kind = 'delete' AND n_rows > 0")
        requests = comparison_df.filter(
            "edit_kind = 'upsert' AND n_rows IS NULL"
        ).select(effective_edits.columns)

        delete_prices(txn, removed_histories.select(HISTORY_KEY))
        bars = window_bars(
            requests, data.bars_for(requests), HotKeys(requests, ["ticker"])
        )
        txn.append(RAW_PRICES, to_raw_prices(bars))
        fetched_histories = requests.join(
            _summarize_histories(txn.last_written(RAW_PRICES)), HISTORY_KEY, "left"
        )

        outcome = expr("if(edit_kind = 'delete', 'removed', 'added')")
        change_log = removed_histories.unionByName(
            fetched_histories.filter("n_rows > 0")
        ).withColumn("outcome", outcome)
        missing_prices = fetched_histories.filter("n_rows IS NULL")
        run_concurrently(
            data.spark,
            partial(refresh_models, txn, data.strict),
            partial(txn.append, RESTATEMENTS, change_log),
            partial(
                txn.upsert,
                MISSING_PRICES,
                missing_prices,
                effective_edits.select(HISTORY_KEY),
            ),
            partial(
                txn.replace, REJECTED_EDITS, validate_edits(data.sponsor_edits).rejected
            ),
        )
    return txn.last_written(RESTATEMENTS)


def _summarize_histories(raw_prices: DataFrame) -> DataFrame:
    closes = get_history_closes(stage_prices(raw_prices).accepted, n_rows=count("*"))
    return closes.select(*HISTORY_KEY, "n_rows", "price_change_pct")
