"""Base classes for streaming jobs: folder layout, checkpointing and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martshift.errors import MartshiftError
from martshift.plans.events import FeedEvents
from martshift.session import STREAM_DEFAULTS, temporary_defaults
from martshift.sources.folders import SourceFolder, replace_tables
from martshift.sources.keyed_table import KeyedTable
from martshift.sources.workspace import Workspace

# Callback (batch_df, batch_id, workspace) that upserts a micro-batch, using its batch ID as the table version.
BatchMergeFn = Callable[[DataFrame, int, Workspace], None]


class StreamingJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``job_dir``.

    By default the job processes all available data and stops. If ``every`` is set to a trigger interval such as
    "1 minute", it keeps running.
    """

    def __init__(self, spark: SparkSession, job_dir: str, every: str | None = None):
        self.spark = spark
        self.home = job_dir
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # A streaming query copies the session config at startup, so the defaults can be unset afterwards.
        with temporary_defaults(self.spark, STREAM_DEFAULTS):
            return (
                writer.option("checkpointLocation", f"{self.home}/checkpoint")
                .trigger(**self._trigger)
                .start()
            )


class FeedJob(StreamingJob):
    """A job that reads the feed tables in ``streamed`` as streams, and the rest as static snapshots at startup."""

    streamed: tuple[str, ...]

    @abstractmethod
    def start(self, events: FeedEvents) -> StreamingQuery:
        """Start or resume the query on a feed whose ``streamed`` tables are streams from any source."""

    def follow(
        self, folder: SourceFolder, max_files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query on files arriving in a feed folder, up to the feed's cutoff."""
        streams = {
            name: folder.stream(name, max_files_per_batch) for name in self.streamed
        }
        return self.start(FeedEvents(self.spark, replace_tables(folder, streams)))


class UpsertingJob(StreamingJob):
    """A job that maintains one current row per ``keys``. Writes are idempotent: replayed micro-batches are skipped."""

    keys: tuple[str, ...]
    looked_up_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, job_dir: str, every: str | None = None):
        super().__init__(spark, job_dir, every)
        self.table = KeyedTable(spark, f"{job_dir}/table", self.keys, self.looked_up_by)

    def read(self) -> DataFrame:
        return self.table.read()

    def _start_upserts(
        self, updates_df: DataFrame, merge_fn: BatchMergeFn
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.table.has_reached(batch_id + 1):
                raise MartshiftError(
                    f"the table in {self.home} is ahead of its checkpoint; start in a new folder"
                )
            with Workspace(self.spark) as workspace:
                # Materialize every batch exactly once, even on replay: evaluating it commits the state store.
                merge_fn(workspace.keep(batch_df, "batch"), batch_id, workspace)

        return self._start(
            updates_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )
