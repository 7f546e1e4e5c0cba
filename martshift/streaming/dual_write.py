"""Dual-write reconciliation: find payments that are missing from one system or whose amounts differ."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martshift.operators.joins import KeySet, union_by_name, aggregate_by_key
from martshift.sources.workspace import Workspace
from martshift.streaming.job import UpsertingJob

_VERDICT_SQL = """CASE
    WHEN legacy_minor IS NULL THEN 'only_platform'
    WHEN platform_minor IS NULL THEN 'only_legacy'
    WHEN platform_minor != legacy_minor THEN 'different'
END"""


class DualWriteCheckJob(UpsertingJob):
    """Tracks unresolved mismatches. A payment is reported once one side has it, and cleared when its match arrives.

    State is one row per payment with each side's amount. A stream-stream outer join could neither report a payment
    before the watermark had passed it nor retract the report.
    """

    keys = ("payment_id",)

    def start(self, platform_df: DataFrame, legacy_df: DataFrame) -> StreamingQuery:
        """Start the query on two streams with ``payment_id`` and ``amount_minor`` columns."""
        streams = {"platform_minor": platform_df, "legacy_minor": legacy_df}
        amounts_df = union_by_name(
            *[
                df.selectExpr("payment_id", f"amount_minor AS {name}")
                for name, df in streams.items()
            ]
        )
        paired_df = aggregate_by_key(
            amounts_df, self.keys, {name: F.max(name) for name in streams}
        )
        return self._start_upserts(
            paired_df.selectExpr("payment_id", f"{_VERDICT_SQL} AS verdict", *streams),
            self._merge,
        )

    def _merge(self, batch_df: DataFrame, batch_id: int, _workspace: Workspace) -> None:
        resolved_df = None
        if self.table.version is not None:
            resolved_df = self.table.read(
                KeySet(batch_df.where("verdict IS NULL").select("payment_id"))
            )
        self.table.upsert(batch_id, batch_df.where("verdict IS NOT NULL"), resolved_df)
