"""Streaming job that appends each payment to a ledger exactly once, with its amount converted to EUR."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, isnull
from pyspark.sql.streaming import StreamingQuery

from martshift.functions.money import money_sum
from martshift.operators.joins import aggregate_by_key
from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.streaming.job import FeedJob

_LEDGER_SCHEMA = (
    "payment_id bigint, order_id bigint, kind string, amount_minor bigint, currency string, "
    "amount_eur decimal(18,2), occurred_at timestamp_ntz, committed_at timestamp_ntz"
)


class PaymentLedgerJob(FeedJob):
    """Applies the batch build's payment staging logic to a stream. State holds one key per payment.

    Spark's file sink records each micro-batch's files in its metadata log, so readers see no duplicates when a batch
    is replayed after a restart.
    """

    streamed = ("payment_events",)

    def start(self, events: FeedEvents) -> StreamingQuery:
        payments = FeedWarehouse(events).payments
        return self._start(
            payments.writeStream.format("parquet").option("path", f"{self.home}/ledger")
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(f"{self.home}/ledger")

    def daily_totals(self) -> DataFrame:
        """Return the payment count, null EUR amount count and EUR total by local commit date, currency and kind."""
        totals = {
            "payment_count": count("*"),
            "unvalued_count": count_if(isnull("amount_eur")),
            "amount_eur": money_sum("amount_eur"),
        }
        return aggregate_by_key(
            self.read(),
            [expr("CAST(committed_at AS DATE) AS commit_day"), "currency", "kind"],
            totals,
        )
