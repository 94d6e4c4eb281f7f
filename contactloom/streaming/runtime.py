"""Shared streaming infrastructure: file sources, exactly-once sinks and query lifecycle management."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from contactloom.plans.staging import temporary_staging
from contactloom.session import SHUFFLE_PARTITIONS, is_local_mode, session_settings
from contactloom.sources import files
from contactloom.sources.schemas import schema_ddl
from contactloom.sources.stored import Store, StoredTable
from contactloom.sources.tables import Sources, table_path

LAST_BATCH_KEY = "last_batch_id"
APPENDED_BATCH_KEY = "appended_batch"
STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# State that grows with the data is kept on disk, and only its changes are checkpointed.
LARGE_STATE_SETTINGS = {
    f"{STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would add a lookup to every write.
    f"{STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Arrivals:
    """Streaming file sources for a data directory. ``arrivals["segments"]`` returns that table as a stream."""

    spark: SparkSession
    data_dir: str
    max_files_per_batch: int = 1000

    def __getitem__(self, name: str) -> DataFrame:
        path = table_path(self.spark, self.data_dir, name)
        if not files.is_folder(self.spark, path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(schema_ddl(name))
        return reader.option("maxFilesPerTrigger", self.max_files_per_batch).parquet(
            path
        )

    def static(self, name: str) -> DataFrame:
        return Sources(self.spark, self.data_dir)[name]


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, with a ``read`` callback that returns its output so far."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    large_state: bool = False

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or with ``availableNow`` if none is given."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with session_settings(self.spark, self._unset_defaults()):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process the files that have arrived since the last run, and return the stored rows."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _unset_defaults(self) -> Mapping[str, str]:
        defaults = dict(LARGE_STATE_SETTINGS) if self.large_state else {}
        if is_local_mode(self.spark):
            # State partitions are never coalesced, and Spark's default of 200 is too many for one machine.
            defaults[SHUFFLE_PARTITIONS] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }


def stream_table(store: Store, name: str) -> StoredTable:
    """Return a stream's sink table. The checkpoint shares its directory, so the two stay together."""
    return StoredTable(store.spark, f"{store.root}/streams/{name}")


def foreach_batch_job(
    df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, dict], None],
    read: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that calls ``process_batch(batch, batch_metadata)`` for each micro-batch.

    The callback must commit ``table`` last, passing that metadata as the commit's ``notes``. The metadata
    records the batch ID, so a batch that Spark replays after a restart is skipped.
    """

    def process_if_new(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = table.version().notes.get(LAST_BATCH_KEY, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint is older than the rows in {table.path}. Start with a new store."
            )
        if batch_id == last_batch_id:
            # Spark commits a batch's state only after the batch has been fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_staging(table.spark):
            process_batch(batch, {LAST_BATCH_KEY: batch_id})

    writer = df.writeStream.outputMode("update").foreachBatch(process_if_new)
    return StreamJob(
        table.spark,
        writer.option("checkpointLocation", f"{table.path}/checkpoint"),
        read,
    )


def upsert_job(
    df: DataFrame, store: Store, name: str, keys: Sequence[str], large_state: bool
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into a table. Each batch writes only the changed groups."""
    table = stream_table(store, name)
    table.create(df.schema)
    job = foreach_batch_job(
        df,
        table,
        lambda batch, batch_metadata: table.upsert(batch, keys, notes=batch_metadata),
        table.read,
    )
    return replace(job, large_state=large_state)


def append_once(table: StoredTable, df: DataFrame, batch_metadata: dict) -> None:
    """Idempotently append a batch to an auxiliary table that is committed before the job's main table."""
    if table.version().notes.get(APPENDED_BATCH_KEY) != batch_metadata[LAST_BATCH_KEY]:
        table.append(df, {APPENDED_BATCH_KEY: batch_metadata[LAST_BATCH_KEY]})


def months_of(days: Iterable[date]) -> set[str]:
    """Return the month partition values for ``days``, in the format ``StoredTable.read_months`` expects."""
    return {day.replace(day=1).isoformat() for day in days}
