"""End-to-end tests for the publishing jobs, from input folder to output folder."""

from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, expr, lit

from martshift.errors import BuildError, SourceError
from martshift.jobs import build, ingest
from martshift.operators.cutoff import Cutoff
from martshift.plans.marts import MARTS
from martshift.queries import oracle
from martshift.sources.folders import SourceFolder, open_datasets
from martshift.sources.schemas import LEGACY, OPERATIONAL
from tests.support.brute_force import ReferenceWarehouse, decimal_total, total
from tests.support.feeds import CUTOFF, make_feed, read_feed, utc, write_feed
from tests.support.results import (
    assert_matches_sql,
    row_multiset,
    index_by_key,
    run_sql,
)


def read_outputs(spark, folder):
    return {
        name: row_multiset(table)
        for name, table in open_datasets(spark, str(folder)).items()
    }


@pytest.fixture(scope="module")
def snapshot(spark, awkward_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("snapshot"))
    return folder, index_by_key(build.rebuild_snapshot(spark, awkward_folder, folder))


@pytest.fixture(scope="module")
def extract(spark, snapshot, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("extract"))
    return folder, index_by_key(build.run_extract(spark, snapshot[0], folder))


def test_rerun_overwrites_marts_and_preserves_unrelated_files(
    spark, medium_folder, tmp_path
):
    feed = read_feed(medium_folder)
    before_any_event = utc("2000-01-01")
    totals = index_by_key(
        build.build_marts(
            spark, "feed", medium_folder, str(tmp_path), Cutoff(before_any_event)
        )
    )
    assert (
        read_outputs(spark, tmp_path)
        == ReferenceWarehouse(feed, before_any_event).marts()
    )
    assert totals == dict.fromkeys(MARTS, (0, 0, 0)) | {
        "mart_duplicate_customers": (1, 0, 0)
    }

    (
        tmp_path / "mart_daily_revenue" / "part-left-by-a-stopped-run.parquet"
    ).write_bytes(b"half a file")
    (tmp_path / "notes.txt").write_text("not ours")
    totals = index_by_key(
        build.build_marts(spark, "feed", medium_folder, str(tmp_path))
    )
    expected = ReferenceWarehouse(feed).marts()
    assert read_outputs(spark, tmp_path) == expected
    assert (tmp_path / "notes.txt").exists()
    for name, mart in open_datasets(spark, str(tmp_path)).items():
        counts = [
            value
            for row in expected[name].elements()
            for column, value in zip(mart.columns, row)
            if type(value) is int and not column.endswith("_id")
        ]
        assert totals[name] == (
            expected[name].total(),
            decimal_total(expected[name]),
            sum(counts),
        )


def test_snapshot_contains_expected_operational_tables(
    spark, awkward, awkward_folder, snapshot
):
    folder, totals = snapshot
    statements = {
        name: f"operational_{name}" for name in ("customers", "orders", "shipments")
    }
    statements |= {
        name: f"stg_{name}"
        for name in ("order_lines", "payments", "order_lifecycle", "promo_applications")
    }
    expected = {
        name: row_multiset(run_sql(oracle.load_statement(sql), awkward_folder))
        for name, sql in statements.items()
    }
    expected |= {
        "products": Counter(awkward["products"]),
        "fx_rates": Counter(set(awkward["fx_daily"])),
    }
    assert read_outputs(spark, folder) == expected

    typed_tables = SourceFolder(spark, folder, OPERATIONAL)
    for name, table in open_datasets(spark, folder).items():
        assert table.dtypes == typed_tables[name].dtypes
        cells = [
            pair
            for row in expected[name].elements()
            for pair in zip(table.columns, row)
        ]
        eur_total = total(
            value
            for column, value in cells
            if column in ("total_eur", "net_eur", "amount_eur")
        )
        revoked = [
            value
            for column, value in cells
            if value and column in ("deleted_at", "removed_at", "cancelled_at")
        ]
        assert totals[name] == (expected[name].total(), eur_total or 0, len(revoked))


def test_extract_merges_accounts_and_keeps_earliest_shipments(
    spark, awkward, awkward_folder, extract
):
    folder, totals = extract
    tables = open_datasets(spark, folder)
    reference = ReferenceWarehouse(awkward)
    assert all(
        table.dtypes == tables[name].dtypes
        for name, table in SourceFolder(spark, folder, LEGACY).items()
    )
    customers = tables["customers"].withColumnRenamed("id", "customer_id")
    assert_matches_sql(
        customers, oracle.load_statement("stg_customers"), awkward_folder
    )
    assert_matches_sql(
        tables["shipments"], oracle.load_statement("stg_shipments"), awkward_folder
    )
    assert index_by_key(tables["orders"].select("id", "customer_id")) == {
        order.id: order.customer for order in reference.orders
    }
    customer_ids = {order.customer for order in reference.orders}
    assert totals["orders"] == (
        len(reference.orders),
        len(customer_ids),
        sum(order.total for order in reference.orders),
    )
    assert totals["customers"] == (
        len(reference.customers) + 1,
        len(reference.customers) + 1,
        0,
    )
    assert totals["payments"] == (
        len(reference.payments),
        0,
        total(payment.eur for payment in reference.payments),
    )


def test_marts_from_legacy_extract_match_reference(spark, awkward, extract, tmp_path):
    build.build_marts(spark, "legacy", extract[0], str(tmp_path))
    assert (
        read_outputs(spark, tmp_path)
        == ReferenceWarehouse(awkward, mistake="wall_clock_lifecycle").marts()
    )


def test_build_rejects_folder_of_wrong_source_type(
    spark, awkward_folder, snapshot, extract, tmp_path
):
    for source, folder in [
        ("legacy", awkward_folder),
        ("feed", extract[0]),
        ("legacy", snapshot[0]),
    ]:
        with pytest.raises(SourceError, match=f"{source} folder"):
            build.build_marts(spark, source, folder, str(tmp_path))


def test_job_does_not_overwrite_input(spark, snapshot):
    with pytest.raises(SourceError, match="would replace the input"):
        build.run_extract(spark, snapshot[0], snapshot[0] + "/")


def test_job_does_not_overwrite_unrelated_files(spark, snapshot, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "invoice.pdf").write_text("not ours")
    with pytest.raises(SourceError, match="invoice.pdf"):
        build.run_extract(spark, snapshot[0], str(tmp_path))
    assert [entry.name for entry in tmp_path.rglob("*")] == ["orders", "invoice.pdf"]


@pytest.mark.parametrize("broken", ["raise_error('no such luck')", "1D"])
def test_build_error_identifies_failing_or_floating_point_mart(
    spark, extract, tmp_path, monkeypatch, broken
):
    def build_broken_mart(warehouse):
        return warehouse.products.withColumn("value", coalesce(expr(broken), lit(1)))

    monkeypatch.setattr(build, "MARTS", {"mart_on_trial": build_broken_mart})
    with pytest.raises(BuildError, match="mart_on_trial"):
        build.build_marts(spark, "legacy", extract[0], str(tmp_path))


def test_validation_quarantines_row_once_per_violated_rule(spark, tmp_path):
    bad_row = (1, 404, "chargeback", 100, "EUR", CUTOFF, CUTOFF)
    folder = write_feed(make_feed(payment_events=[bad_row, bad_row]), tmp_path / "feed")
    report = ingest.validate_feed(spark, folder, str(tmp_path / "quarantine"))
    violations = ("bad_value", "unknown_order")
    assert row_multiset(report.where("bad_rows > 0")) == {
        (rule, "payment_events", 1): 1 for rule in violations
    }
    assert read_outputs(spark, tmp_path / "quarantine")["payment_events"] == {
        (rule, *bad_row): 1 for rule in violations
    }
    assert read_feed(folder)["payment_events"] == [bad_row, bad_row]


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        (
            {"shipments": [(1, 1, None, None, CUTOFF)]},
            "shipments.shipped_at holds nulls",
        ),
        (
            {"products": [("S1", "one", "toys"), ("S1", "other", "toys")]},
            "products.sku repeats 'S1'",
        ),
        ({"currencies": [("EUR", 2), ("EUR", 2)]}, "currencies.code repeats 'EUR'"),
    ],
)
def test_validation_fails_on_not_null_or_unique_constraint_violation(
    spark, tmp_path, tables, message
):
    with pytest.raises(SourceError, match=message):
        ingest.validate_feed(
            spark,
            write_feed(make_feed(**tables), tmp_path / "feed"),
            str(tmp_path / "quarantine"),
        )
