"""Streaming results converge to the batch result despite out-of-order data, late duplicates, restarts and replays."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from martshift.sources.folders import SourceFolder
from martshift.streaming.currency_revenue import CurrencyRevenueJob
from martshift.streaming.customer_state import CustomerStateJob
from martshift.streaming.dual_write import DualWriteCheckJob
from martshift.streaming.order_status import OrderStatusJob
from martshift.streaming.payment_ledger import PaymentLedgerJob
from tests.support.feeds import make_feed, write_feed
from tests.support.results import row_multiset

JOBS = {
    CustomerStateJob: "stream_customer_state",
    OrderStatusJob: "stream_order_status",
    PaymentLedgerJob: "stg_payments",
    CurrencyRevenueJob: "mart_revenue_by_day_currency",
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def delete_last_commit(home: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = home / "checkpoint" / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for entry in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        entry.unlink()


@pytest.fixture
def home(tmp_path):
    return tmp_path / "home"


@pytest.fixture
def catch_up(spark, awkward, tmp_path, home, job):
    """Return a function that writes the given parts (of four random splits per streamed table) and reruns the job."""
    feed_dir = tmp_path / "feed"
    write_feed(
        {table: rows for table, rows in awkward.items() if table not in job.streamed},
        feed_dir,
    )
    shuffled_rows = {
        table: random.Random(9).sample(awkward[table], len(awkward[table]))
        for table in job.streamed
    }

    def run_job(*parts):
        for part in parts:
            write_feed(
                {table: rows[part::4] for table, rows in shuffled_rows.items()},
                feed_dir,
                part,
            )
        job(spark, str(home)).follow(
            SourceFolder(spark, str(feed_dir)), max_files_per_batch=1
        ).awaitTermination()

    return run_job


@pytest.mark.parametrize("job", [CustomerStateJob])
def test_raises_when_table_is_ahead_of_checkpoint(spark, home, catch_up, job):
    job(spark, str(home)).table.upsert(7, spark.range(1))
    with pytest.raises(StreamingQueryException, match="ahead of its checkpoint"):
        catch_up(0)


@pytest.mark.parametrize("job", JOBS)
def test_empty_feed_produces_empty_table(spark, tmp_path, job):
    streaming_job = job(spark, str(tmp_path / "home"))
    streaming_job.follow(
        SourceFolder(spark, write_feed(make_feed(), tmp_path / "feed"))
    ).awaitTermination()
    assert streaming_job.read().isEmpty()


def test_dual_write_mismatch_is_reported_immediately_and_cleared_on_match(
    spark, tmp_path
):
    schema = "payment_id long, amount_minor long"

    def append_and_reconcile(**sources):
        for source, rows in sources.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.mode(
                "append"
            ).parquet(str(tmp_path / source))
        job = DualWriteCheckJob(spark, str(tmp_path / "home"))
        job.start(
            *[
                spark.readStream.schema(schema).parquet(str(tmp_path / source))
                for source in sources
            ]
        ).awaitTermination()
        return row_multiset(job.read())

    assert append_and_reconcile(
        platform=[(1, 10), (2, 20), (3, 0)], legacy=[(1, 10), (4, 40)]
    ) == Counter(
        [
            (2, "only_platform", 20, None),
            (3, "only_platform", 0, None),
            (4, "only_legacy", None, 40),
        ]
    )
    expected = Counter([(3, "only_platform", 0, None), (4, "different", -40, 40)])
    assert (
        append_and_reconcile(platform=[(4, -40), (1, 10)], legacy=[(2, 20)]) == expected
    )
    delete_last_commit(tmp_path / "home")
    assert append_and_reconcile(platform=[(2, 20)], legacy=[]) == expected
