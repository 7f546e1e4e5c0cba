"""Streaming job that maintains each account's current profile and deletion state."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martshift.plans.events import FeedEvents
from martshift.plans.identity import PROFILE_COLUMNS
from martshift.sources.workspace import Workspace
from martshift.streaming.job import FeedJob, UpsertingJob


class CustomerStateJob(FeedJob, UpsertingJob):
    """Runs the same aggregation as the batch build on streaming input. State is one row per account."""

    streamed = ("customer_versions", "customer_status_events")
    keys = ("id",)

    def start(self, events: FeedEvents) -> StreamingQuery:
        return self._start_upserts(
            events.accounts.selectExpr(
                "customer_id AS id", *PROFILE_COLUMNS, "deleted_at"
            ),
            self._merge,
        )

    def _merge(self, batch_df: DataFrame, batch_id: int, _workspace: Workspace) -> None:
        self.table.upsert(batch_id, batch_df)
