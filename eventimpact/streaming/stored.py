"""Resolve a store's tables by name, including the merge-on-read logic of streaming tables."""

from eventimpact.store import Snapshot, Table
from eventimpact.streaming import bars, closes, loading, outages

MERGE_ON_READ_TABLES = (
    bars.DAILY_BARS,
    bars.CANDLE_BARS,
    bars.WEEKLY_CANDLES,
    closes.EVENT_CLOSES,
    closes.OVERVIEW_CLOSES,
    closes.OVERVIEW_FINISHES,
    closes.OVERVIEW_DAYS,
    closes.SEASON_OVERVIEW,
    loading.STREAMED_RESPONSES,
    loading.RESULT_DATES,
    outages.OUTAGES,
)


def list_readable_tables(snapshot: Snapshot) -> list[Table]:
    tables_by_name = {table.name: table for table in MERGE_ON_READ_TABLES}
    return [tables_by_name.get(table.name, table) for table in snapshot.tables()]
