"""Tests for CLI exit codes and messages."""

import json
from hashlib import sha256
from pathlib import Path

import pytest

from martshift.cli import CHECK_FAILED, SUCCESS, UNUSABLE_INPUT, main
from martshift.jobs import ingest
from tests.support.feeds import make_feed, utc, write_feed


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        exit_code = main(list(map(str, args)), spark)
        captured = capsys.readouterr()
        return exit_code, captured.out, captured.err.splitlines()

    return run_cli


@pytest.fixture
def plain_folder(tmp_path):
    """Write a feed with one 12.00 EUR guest order on a date with no edge cases."""
    timestamp = utc("2025-06-03 10:00")
    feed = make_feed(
        platform_orders=[(1, None, None, timestamp)],
        order_lines=[(1, 1, "S1", 1, 1200, 0, "EUR", timestamp)],
        payment_events=[(1, 1, "capture", 1200, "EUR", timestamp, timestamp)],
    )
    return write_feed(feed, tmp_path / "feed")


def test_migration_end_to_end(run, plain_folder, tmp_path):
    day = "2026-01-15"
    snapshot, extract, legacy_marts, new_marts = (
        tmp_path / name / day for name in ("snapshot", "extract", "old", "new")
    )
    for command in [
        ("ingest", "--data", plain_folder),
        ("validate", "--data", plain_folder, "--out", tmp_path / "quarantine"),
        ("rebuild", "--data", plain_folder, "--out", snapshot),
        ("extract", "--data", snapshot, "--out", extract),
        ("build", "--source", "legacy", "--data", extract, "--out", legacy_marts),
        ("build", "--data", plain_folder, "--out", new_marts),
        ("compare", legacy_marts, new_marts),
        ("parity", "--data", plain_folder, "--extract", extract, "--staging"),
        ("audit", "--data", plain_folder, "--require-silence"),
        (
            "audit",
            "--data",
            plain_folder,
            "--days",
            day,
            "--snapshots",
            snapshot.parent,
            "--require-silence",
            day,
        ),
        (
            "backtest",
            "--data",
            plain_folder,
            "--days",
            day,
            "--baselines",
            legacy_marts.parent,
        ),
        (
            "reconcile",
            "--data",
            plain_folder,
            "--snapshot",
            snapshot,
            "--report",
            tmp_path / "reconciled",
        ),
        (
            "export",
            "--data",
            plain_folder,
            "--days",
            day,
            "--out",
            tmp_path / "windows",
        ),
        (
            "manifest",
            "--data",
            tmp_path / "windows" / day,
            "--manifest",
            tmp_path / "windows" / day / "manifest.json",
        ),
        ("refresh", "--data", tmp_path / "windows" / day, "--out", tmp_path / "store"),
        ("columns", "--data", extract, "--controls", "orders.status"),
        (
            "advance",
            "refund-rate",
            "--data",
            plain_folder,
            "--out",
            tmp_path / "refunds",
        ),
        (
            "stream",
            "payment-ledger",
            "--data",
            plain_folder,
            "--out",
            tmp_path / "ledger",
        ),
        (
            "dual-write",
            "--data",
            plain_folder,
            "--legacy",
            extract,
            "--out",
            tmp_path / "differences",
        ),
    ]:
        exit_code, _, failures = run(*command)
        assert (exit_code, failures) == (SUCCESS, []), command

    assert run("compare", legacy_marts, extract)[0] == CHECK_FAILED
    early_cutoff_args = "--cutoff", "2025-01-01T00Z"
    assert (
        run(
            "reconcile",
            "--data",
            plain_folder,
            "--snapshot",
            snapshot,
            *early_cutoff_args,
        )[0]
        == CHECK_FAILED
    )
    exit_code, _, (failure,) = run(
        "columns", "--data", extract, "--unused", "orders.status"
    )
    assert exit_code == CHECK_FAILED
    assert "column_name=orders.status mart=mart_order_status_distribution" in failure


def test_backtest_reports_mismatched_cutoff_and_mart(run, awkward_folder):
    exit_code, _, (failure,) = run(
        "backtest", "--data", awkward_folder, "--days", "2025-07-01", "2025-12-31"
    )
    assert exit_code == CHECK_FAILED
    assert "cutoff_date=2025-12-31 mart=mart_order_status_distribution" in failure


def test_parity_and_strict_audit_fail_on_edge_case_feed(run, awkward_folder):
    assert run("parity", "--data", awkward_folder)[0] == CHECK_FAILED
    assert (
        run("audit", "--data", awkward_folder, "--require-silence")[0] == CHECK_FAILED
    )


def test_matrix_fails_when_no_cutoff_detects_a_variant(run, plain_folder):
    options = (
        "--days",
        "2025-06-01",
        "2025-06-09",
        "--variants",
        "refunds_ignored",
        "null_guest",
    )
    exit_code, _, failures = run("matrix", "--data", plain_folder, *options)
    assert (exit_code, [failure.split()[1] for failure in failures]) == (
        CHECK_FAILED,
        ["variant=refunds_ignored"] * 2,
    )


def test_long_report_is_not_truncated(spark, run, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "describe_delivery", lambda *_args: spark.range(1140))
    assert len(run("ingest", "--data", tmp_path)[1].splitlines()) == 1 + 1140
    run("ingest", "--data", tmp_path, "--report", tmp_path / "report")
    assert spark.read.parquet(str(tmp_path / "report")).count() == 1140


def test_prove_runs_all_gates_and_lists_failures_in_order(run, plain_folder, tmp_path):
    files = Path(plain_folder).glob("*/*.parquet")
    hashes = {
        str(file.relative_to(plain_folder)): sha256(file.read_bytes()).hexdigest()
        for file in files
    }
    (tmp_path / "manifest.json").write_text(
        json.dumps(hashes | {"lost.parquet": "0" * 64})
    )

    exit_code, stdout, failures = run(
        "prove", "--data", plain_folder, "--manifest", tmp_path / "manifest.json"
    )
    table = [
        [cell.strip() for cell in line.split("|")[2:5]]
        for line in stdout.splitlines()
        if line[1:2].isdigit()
    ]
    # This minimal feed exposes only one rule variant: a null customer ID for the guest order.
    assert table == [
        ["manifest", "13", "1"],
        ["inputs", "12", "0"],
        ["route_parity", "135", "0"],
        ["rule_variants", "36", "35"],
        ["risk_audits", "22", "0"],
        ["dead_columns", "30", "0"],
        ["exact_types", "15", "0"],
    ]
    assert exit_code == CHECK_FAILED
    assert [failure.split()[2] for failure in failures] == [
        "gate=manifest",
        "gate=rule_variants",
    ]


def test_unusable_input_is_reported_without_traceback(run, tmp_path):
    exit_code, _, errors = run("build", "--data", tmp_path, "--out", tmp_path / "out")
    assert (exit_code, errors) == (
        UNUSABLE_INPUT,
        [f"error: no data files in {tmp_path}"],
    )
