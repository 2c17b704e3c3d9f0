"""Read landed files as a stream and apply each micro-batch to a store exactly once."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from eventimpact.dataset import Dataset
from eventimpact.errors import StoreMismatchError
from eventimpact.scratch import temporary_scratch
from eventimpact.sources.landing import find_source
from eventimpact.sources.schemas import SOURCE_SCHEMAS
from eventimpact.store import Transaction, Store, Table

BACKLOG_BATCHES = 3
MAX_BATCH_BYTES = 1024**4

ApplyBatch = Callable[[Transaction, DataFrame], object]


def read_source_stream(dataset: Dataset, name: str) -> DataFrame:
    """Read a source table as a stream, splitting its backlog into a few size-limited batches.

    A folder source is monitored for new files. A single-file source cannot grow or be read
    incrementally, so it is split once into multiple files inside the store.
    """
    source = find_source(dataset.spark, dataset.data_dir, name)
    if source.location.is_folder():
        batch_bytes = math.ceil(max(source.location.size(), 1) / BACKLOG_BATCHES)
        return source.load(
            streaming=True, maxBytesPerTrigger=min(batch_bytes, MAX_BATCH_BYTES)
        )
    df = source.load()
    n_rows = df.count()
    files_per_batch = dataset.spark.sparkContext.defaultParallelism
    rows_per_file = math.ceil(n_rows / (BACKLOG_BATCHES * files_per_batch))
    landing_table = Table(
        f"landed_{name}", SOURCE_SCHEMAS[name], rows_per_file=rows_per_file
    )
    with dataset.store.update() as txn:
        if not txn.has(landing_table):
            txn.replace(landing_table, df, clustered=True)
        elif txn.read(landing_table).count() != n_rows:
            raise StoreMismatchError(
                f"{name} was replaced; land new rows as files in a folder"
            )
    (folder,) = txn.folders(landing_table)
    reader = dataset.spark.readStream.schema(landing_table.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: ApplyBatch,
    every: str | None = None,
) -> None:
    """Process new data since the last run and stop, or keep triggering at the ``every`` interval.

    The batch ID is committed atomically with the table writes. If Spark replays a committed batch
    after stopping before its own checkpoint, the batch is skipped.
    """
    checkpoint = store.root / f"_checkpoints/{name}"
    if store.snapshot().last_batch(name) >= 0 and not checkpoint.exists():
        raise StoreMismatchError(
            f"the store has batches of {name}, but {checkpoint.path} is gone"
        )

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        with Store(
            batch.sparkSession, store.root.path
        ).update() as txn, temporary_scratch():
            if batch_id > txn.last_batch(name):
                apply_batch(txn, batch)
                txn.record_batch(name, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(apply_batch_once)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
