"""Keep the order table and all marts consistent with a full build as feed deliveries arrive."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from martshift.concurrency import run_concurrently
from martshift.errors import MartshiftError, SourceError
from martshift.operators.cutoff import Cutoff
from martshift.operators.joins import labels, union_by_name
from martshift.operators.multiset import diff_counts
from martshift.operators.profile import tallied_checksum
from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.plans.legacy import operational_orders
from martshift.plans.marts import MARTS
from martshift.plans.warehouse import COMMON_ORDER_COLUMNS
from martshift.sources.files import Folder
from martshift.sources.folders import LazyTables, SourceFolder, Tables, open_datasets
from martshift.sources.keyed_table import KeyedTable
from martshift.sources.schemas import FEED, FEED_EVENT_TIME
from martshift.sources.workspace import Workspace, build_and_union_reports

_TABLES = {"operational_orders": operational_orders, **MARTS}
_ORDER_COLUMNS = (
    *COMMON_ORDER_COLUMNS,
    "account_id",
    "guest_email",
    "channel",
    "operational_status",
)
_APPEND_ONLY_TABLES = (*FEED_EVENT_TIME, "fx_daily")


class MartStore:
    """A folder of versioned snapshots (editions) of sixteen tables, with a commit log of ingested deliveries.

    A late-arriving row can reassign any customer's orders, so each edition is rebuilt from all deliveries to date,
    which must remain at their original paths. The log entry publishes all tables of an edition atomically, so readers
    never see an interrupted build.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._log = KeyedTable(spark, self._folder.child("log"), ["step"])

    def log(self) -> DataFrame:
        """Return the commit log: one row per ``step``, with its ``delivery``, ``cutoff`` and output ``edition``."""
        return self._log.read()

    def tables(self) -> Tables:
        """Return the tables of the latest edition, or an empty mapping before the first delivery."""
        if self._log.version is None:
            return {}
        return open_datasets(
            self.spark,
            self._folder.child(self.log().agg(max_by("edition", "step")).first()[0]),
        )

    def take_in(self, delivery_path: str, cutoff: Cutoff) -> None:
        """Ingest a delivery folder and advance the tables to ``cutoff``.

        Events and FX rates may be late or duplicated. The catalog and currencies replace earlier versions. Deliveries
        after the first may omit tables, and a re-ingested delivery keeps its original position in the sequence.
        """
        commits = []
        if self._log.version is not None:
            commits = sorted(
                self.log()
                .selectExpr("step", "delivery", "unix_micros(cutoff) AS micros")
                .collect()
            )
        if commits and commits[-1].micros > cutoff.micros:
            raise MartshiftError(f"the tables cannot go back to {cutoff.instant}")
        delivery_path = Folder(self.spark, delivery_path).uri
        paths = dict.fromkeys([*(commit.delivery for commit in commits), delivery_path])
        feed = _merge_deliveries([SourceFolder(self.spark, path) for path in paths])
        edition = f"editions/{len(commits)}.{uuid4().hex}"
        with Workspace(self.spark) as workspace:
            warehouse = FeedWarehouse(
                FeedEvents(self.spark, feed, cutoff, workspace), stored=_ORDER_COLUMNS
            )
            out = self._folder.child(edition)
            run_concurrently(
                self.spark,
                _TABLES,
                lambda name: _TABLES[name](warehouse).write.parquet(f"{out}/{name}"),
            )
        log_entry_df = labels(
            self.spark,
            ["step", "delivery", "edition"],
            [(len(commits), delivery_path, edition)],
        )
        self._log.upsert(
            len(commits), log_entry_df.withColumn("cutoff", cutoff.literal)
        )


def summarise_restatement(
    spark: SparkSession, before: Tables, after: Tables
) -> DataFrame:
    """Compare two editions per table: row counts, rows removed and added, and the decimal checksum of ``after``."""

    def build_report(name: str) -> DataFrame:
        after_df = after[name]
        return diff_counts(
            after_df,
            before.get(name, after_df.limit(0)),
            decimal_total=tallied_checksum(after_df),
        ).selectExpr(
            f"'{name}' AS table_name",
            *(
                "rows_b AS rows_before",
                "rows_a AS rows_after",
                "only_b AS removed_rows",
                "only_a AS added_rows",
            ),
            "decimal_total",
        )

    return build_and_union_reports(spark, after, build_report)


def _merge_deliveries(deliveries: list[SourceFolder]) -> Tables:
    def load_table(name: str) -> DataFrame:
        sources = [delivery for delivery in deliveries if delivery.holds(name)]
        if not sources:
            raise SourceError(f"no delivery holds the table {name}")
        return (
            union_by_name(*[delivery[name] for delivery in sources])
            if name in _APPEND_ONLY_TABLES
            else sources[-1][name]
        )

    return LazyTables(FEED.schemas, load_table)
