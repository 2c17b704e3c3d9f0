"""Access to the input, stored and derived tables available to queries."""

from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from eventimpact.errors import MissingTableError
from eventimpact.models.mart import build_mart, get_priced_races
from eventimpact.models.requests import (
    get_listed_tickers,
    build_price_requests,
    compute_request_coverage,
    shared_tickers,
    get_team_race_dates,
    window_bars,
)
from eventimpact.models.staging import stage_prices, stage_results
from eventimpact.models.tables import (
    MART,
    MERGED_SPONSORS,
    RAW_PRICES,
    RAW_RESULTS,
    STAGED_PRICES,
    STAGED_RESULTS,
)
from eventimpact.operators.joins import HotKeys
from eventimpact.scratch import materialize, new_scratch_dir
from eventimpact.settings import DEFAULT_AS_OF
from eventimpact.sources import payloads
from eventimpact.sources.bars import daily_bars, prefilter_deliveries
from eventimpact.sources.landing import read_source
from eventimpact.store import Snapshot, Store, Table


@dataclass
class Dataset:
    """The input tables in ``data_dir``, plus the options shared by all named queries.

    If ``store_dir`` is set, stored tables are read from a single snapshot and jobs write to that
    store. Otherwise, staging and mart tables are derived on the fly and jobs write to a scratch
    store. Races up to ``as_of`` count as completed; None means today. ``strict`` makes jobs fail on
    rejected rows and unknown teams instead of reporting them. ``edited_sponsors`` uses the sponsor
    list stored by ``merge_sponsor_edits`` instead of the input table.
    """

    spark: SparkSession
    data_dir: str
    store_dir: str | None = None
    as_of: date | None = DEFAULT_AS_OF
    strict: bool = False
    edited_sponsors: bool = False

    def __post_init__(self):
        self.as_of = self.as_of or date.today()

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.store_dir or new_scratch_dir(self.spark, "store"))

    @cached_property
    def teams(self) -> DataFrame:
        return self.source("teams")

    @cached_property
    def exchanges(self) -> DataFrame:
        return self.source("exchanges")

    @cached_property
    def sponsors(self) -> DataFrame:
        if not self.edited_sponsors:
            return self.source("sponsors")
        if (merged := self._stored(MERGED_SPONSORS)) is None:
            raise MissingTableError(
                "the store has no edited sponsor list; run merge_sponsor_edits"
            )
        return merged

    @cached_property
    def shared_tickers(self) -> HotKeys:
        return shared_tickers(get_listed_tickers(self.sponsors))

    @cached_property
    def sponsor_edits(self) -> DataFrame:
        return self.source("sponsor_edits")

    @cached_property
    def payloads(self) -> DataFrame:
        """All landed API responses, with their validation results."""
        return payloads.validate_payloads(self.source("api_payloads"), self.as_of)

    def with_saved_payloads(self) -> "Dataset":
        """Return a copy with payloads validated once and materialized, for jobs that reuse them."""
        dataset = copy(self)
        rejected_body = when(col("verdict").isNotNull(), col("body"))
        dataset.payloads = materialize(self.payloads.withColumn("body", rejected_body))
        return dataset

    @cached_property
    def current_payloads(self) -> DataFrame:
        return payloads.current_payloads(self.payloads)

    @cached_property
    def calendar(self) -> DataFrame:
        return payloads.build_race_calendar(self.current_payloads, self.as_of)

    @cached_property
    def feed_results(self) -> DataFrame:
        """Untyped feed results for all completed rounds."""
        return payloads.get_completed_results(self.current_payloads, self.as_of)

    @cached_property
    def requests(self) -> DataFrame:
        """Price requests derived from the feed results."""
        return build_price_requests(
            get_team_race_dates(self.feed_results), self.teams, self.sponsors
        )

    @cached_property
    def saved_requests(self) -> DataFrame:
        """Materialized ``requests``, for queries that read them more than once."""
        return materialize(self.requests)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.source("price_bars")

    @cached_property
    def bars(self) -> DataFrame:
        return daily_bars(self.deliveries, self.exchanges)

    def bars_for(self, windows: DataFrame) -> DataFrame:
        """Return the daily bars for ``windows``. Bars outside them may be missing or stale."""
        return daily_bars(
            prefilter_deliveries(self.deliveries, windows), self.exchanges
        )

    @cached_property
    def window_bars(self) -> DataFrame:
        """The bars that a full load would store."""
        requests = self.saved_requests
        return window_bars(requests, self.bars_for(requests), self.shared_tickers)

    @cached_property
    def coverage(self) -> DataFrame:
        """Each price request with its bar count."""
        requests = self.saved_requests
        return compute_request_coverage(
            requests, self.bars_for(requests), self.shared_tickers
        )

    @cached_property
    def raw_results(self) -> DataFrame:
        return self._stored(RAW_RESULTS) or self.source(RAW_RESULTS.name)

    @cached_property
    def raw_prices(self) -> DataFrame:
        return self._stored(RAW_PRICES) or self.source(RAW_PRICES.name)

    @cached_property
    def results(self) -> DataFrame:
        return self._stored(STAGED_RESULTS) or stage_results(self.raw_results).accepted

    @cached_property
    def prices(self) -> DataFrame:
        return self._stored(STAGED_PRICES) or stage_prices(self.raw_prices).accepted

    @cached_property
    def mart(self) -> DataFrame:
        return self._stored(MART) or build_mart(self.results, self.prices)

    @cached_property
    def mart_races(self) -> DataFrame:
        """The team and race combinations in ``mart``. May contain duplicates."""
        return self._stored(MART) or get_priced_races(self.results, self.prices)

    @cached_property
    def saved_mart(self) -> DataFrame:
        """Materialized ``mart``, for queries that read it more than once."""
        return self._stored(MART) or materialize(self.mart)

    @cached_property
    def snapshot(self) -> Snapshot | None:
        """The store snapshot this dataset reads, or None if ``store_dir`` is not set."""
        return self.store.snapshot() if self.store_dir else None

    def _stored(self, table: Table) -> DataFrame | None:
        return (
            self.snapshot.read(table)
            if self.snapshot and self.snapshot.has(table)
            else None
        )
