"""Command-line interface: build marts, validate a migration, and keep tables up to date.

Every command prints its full report, or writes it as Parquet with --report. The exit status is 0 on success, 1 if a
check fails, and 2 if the input is invalid.
"""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, length, lit

from martshift.errors import MartshiftError
from martshift.jobs import build, deliveries, export, incremental, ingest
from martshift.operators.cutoff import Cutoff
from martshift.plans.events import get_delivery_cutoff
from martshift.proof import (
    audits,
    baseline,
    gates,
    impact,
    manifest,
    parity,
    reconcile,
    variants,
)
from martshift.session import session_builder
from martshift.sources.folders import SourceFolder
from martshift.sources.schemas import LEGACY, OPERATIONAL
from martshift.sources.workspace import Workspace, materialize
from martshift.streaming.currency_revenue import CurrencyRevenueJob
from martshift.streaming.customer_state import CustomerStateJob
from martshift.streaming.dual_write import DualWriteCheckJob
from martshift.streaming.order_status import OrderStatusJob
from martshift.streaming.payment_ledger import PaymentLedgerJob

SUCCESS, CHECK_FAILED, UNUSABLE_INPUT = 0, 1, 2

_STREAMS = {
    "customer-state": CustomerStateJob,
    "order-status": OrderStatusJob,
    "payment-ledger": PaymentLedgerJob,
    "currency-revenue": CurrencyRevenueJob,
}
_INCREMENTAL_JOBS = {
    "orders": incremental.advance_orders,
    "refund-rate": incremental.advance_refund_rate,
}

_MISMATCH_CONDITION = "only_a + only_b > 0"


class CommandResult(NamedTuple):
    """A command's report, and the SQL predicate that identifies its failing rows."""

    report: DataFrame
    failing: str = "false"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    spark = spark or session_builder().getOrCreate()
    try:
        result = args.run(spark, args)
        return (
            CHECK_FAILED
            if (
                _write_report(result, args.report)
                if args.report
                else _print_report(result)
            )
            else SUCCESS
        )
    except MartshiftError as error:
        print(f"error: {error}", file=sys.stderr)
        return UNUSABLE_INPUT


def _write_report(result: CommandResult, path: str) -> int:
    """Write a report to a new folder and return the number of failing rows. Scales to reports of any size."""
    row_count, failures = (
        materialize(result.report, path)
        .selectExpr("count(*)", f"count_if({result.failing})")
        .first()
    )
    print(f"{row_count} rows written to {path}")
    if failures:
        print(f"FAILED {failures} rows, those where {result.failing}", file=sys.stderr)
    return failures


def _print_report(result: CommandResult) -> int:
    """Stream all rows to stdout, echo failing rows to stderr, and return the number of failing rows."""
    columns, failures = result.report.columns, 0
    with Workspace(result.report.sparkSession) as workspace:
        report = workspace.keep(result.report, "report")
        cells = [coalesce(col(name).cast("string"), lit("NULL")) for name in columns]
        widths = report.agg(*[F.max(length(cell)) for cell in cells]).first()
        row_format = "|" + "".join(
            f"{{:{max(len(name), width or 0)}}}|"
            for name, width in zip(columns, widths)
        )
        print(row_format.format(*columns))
        for *row, is_failing in (
            report.orderBy(*columns)
            .select(*cells, expr(result.failing))
            .toLocalIterator()
        ):
            print(row_format.format(*row))
            if is_failing:
                print("FAILED", *map("{}={}".format, columns, row), file=sys.stderr)
                failures += 1
    return failures


def _feed(spark: SparkSession, args: argparse.Namespace) -> SourceFolder:
    return SourceFolder(spark, args.data).verified()


def _load_historical_feed(
    spark: SparkSession, args: argparse.Namespace
) -> SourceFolder:
    return SourceFolder(spark, args.data).verified(without=["extract_meta"])


def _row_count(df: DataFrame) -> DataFrame:
    return df.agg(count("*").alias("row_count"))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Validate a feed's schemas and count the delivered rows."""
    return CommandResult(ingest.describe_delivery(spark, args.data))


def _validate(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Copy feed rows that a build would drop or leave without a EUR value to a quarantine folder."""
    return CommandResult(ingest.validate_feed(spark, args.data, args.out))


def _build(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Publish the fifteen marts from a feed or a legacy extract."""
    return CommandResult(
        build.build_marts(spark, args.source, args.data, args.out, args.cutoff)
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Rebuild the operational database's tables from a feed and write them out."""
    return CommandResult(
        build.rebuild_snapshot(spark, args.data, args.out, args.cutoff)
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Write the legacy extract of an operational snapshot."""
    return CommandResult(build.run_extract(spark, args.data, args.out))


def _compare(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Compare two folders of marts for an exact match."""
    return CommandResult(
        parity.compare_folders(spark, args.a, args.b), "verdict != 'match'"
    )


def _parity(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Compare the marts of a feed with those of a legacy extract, by default one rebuilt from the feed."""
    extract = (
        SourceFolder(spark, args.extract, LEGACY).verified() if args.extract else None
    )
    compare = parity.staging_parity if args.staging else parity.route_parity
    return CommandResult(
        compare(spark, _feed(spark, args), extract=extract), _MISMATCH_CONDITION
    )


def _backtest(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Compare the feed and legacy pipelines with each other or with stored legacy marts at past midnight cutoffs."""
    feed = _load_historical_feed(spark, args)
    days = args.days or parity.BACKTEST_DAYS
    if args.baselines:
        baseline_dirs = {day: f"{args.baselines}/{day}" for day in days}
        return CommandResult(
            baseline.compare_with_baselines(spark, feed, baseline_dirs),
            "verdict != 'match'",
        )
    return CommandResult(parity.backtest(spark, feed, days), _MISMATCH_CONDITION)


def _audit(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Count risky edge cases in a feed at its current cutoff or on past days, optionally against stored snapshots."""
    days = args.days or (parity.BACKTEST_DAYS if args.snapshots else ())
    fail_condition = "false" if args.require_silence is None else "NOT is_silent"
    if args.require_silence:
        if not set(args.require_silence) <= set(days):
            raise MartshiftError(
                "silence can only be required on days that are audited"
            )
        fail_condition += f" AND string(cutoff_date) IN ({', '.join(repr(str(day)) for day in args.require_silence)})"
    if not days:
        return CommandResult(
            audits.risk_summary(spark, _feed(spark, args)), fail_condition
        )
    snapshots = {
        day: args.snapshots
        and SourceFolder(spark, f"{args.snapshots}/{day}", OPERATIONAL)
        for day in days
    }
    return CommandResult(
        audits.risks_by_cutoff(spark, _load_historical_feed(spark, args), snapshots),
        fail_condition,
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """List the records that differ between a stored snapshot and the feed."""
    snapshot = SourceFolder(spark, args.snapshot, OPERATIONAL)
    return CommandResult(
        reconcile.reconcile_snapshot(spark, _feed(spark, args), snapshot, args.cutoff),
        "true",
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Export a checksummed point-in-time copy of the feed for each of several past days."""
    return CommandResult(
        export.export_windows(
            SourceFolder(spark, args.data), args.days or parity.BACKTEST_DAYS, args.out
        )
    )


def _impact(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Show how many rows of each mart change under incorrect rule variants."""
    return CommandResult(
        impact.rule_impact(
            spark,
            _feed(spark, args),
            {name: variants.ALL[name] for name in args.variants},
        )
    )


def _matrix(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Show which incorrect rule variants a parity check would detect on each day. Fails if any is never detected."""
    selected_variants = {name: variants.ALL[name] for name in args.variants}
    cutoffs = parity.midnights(args.days or parity.BACKTEST_DAYS)
    matrix = impact.regression_matrix(
        spark, _load_historical_feed(spark, args), selected_variants, cutoffs
    )
    is_ever_caught = bool_or("is_caught").over(Window.partitionBy("variant"))
    return CommandResult(
        matrix.withColumn("is_ever_caught", is_ever_caught), "NOT is_ever_caught"
    )


def _columns(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Verify that the legacy extract columns declared unused do not affect any mart."""
    extract = SourceFolder(spark, args.data, LEGACY).verified()
    report = impact.column_impact(spark, extract, [*args.unused, *args.controls])
    flagged_report = report.withColumn(
        "declared_unused", col("column_name").isin(*args.unused)
    )
    return CommandResult(flagged_report, "declared_unused AND changed_rows > 0")


def _manifest(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Check delivered files against their SHA-256 hashes."""
    return CommandResult(
        manifest.audit_delivery(spark, args.data, args.manifest), "verdict != 'ok'"
    )


def _prove(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Run all seven migration validation checks. Failed checks are listed in order."""
    return CommandResult(
        gates.run_proof(SourceFolder(spark, args.data), args.data, args.manifest),
        "NOT passed",
    )


def _advance(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Create a stored table, or update it incrementally for a later cutoff and newly arrived files."""
    feed = _feed(spark, args)
    table = _INCREMENTAL_JOBS[args.table](
        spark, feed, args.out, args.cutoff or get_delivery_cutoff(feed)
    )
    return CommandResult(_row_count(table.read()))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Ingest a delivery into the stored order table and marts, and summarise the resulting restatements."""
    store = deliveries.MartStore(spark, args.out)
    previous_tables = store.tables()
    store.take_in(
        args.data, args.cutoff or get_delivery_cutoff(SourceFolder(spark, args.data))
    )
    return CommandResult(
        deliveries.summarise_restatement(spark, previous_tables, store.tables())
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Run a streaming job that updates a table as files arrive in a feed folder."""
    job = _STREAMS[args.job](spark, args.out, args.every)
    job.follow(_feed(spark, args), args.max_files).awaitTermination()
    return CommandResult(_row_count(job.read()))


def _dual_write(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Reconcile the payment streams from a feed folder and a legacy folder."""
    feed = _feed(spark, args)
    job = DualWriteCheckJob(spark, args.out, args.every)
    platform_stream = get_delivery_cutoff(feed).visible(
        feed.stream("payment_events", args.max_files)
    )
    legacy_stream = SourceFolder(spark, args.legacy, LEGACY).stream(
        "payments", args.max_files
    )
    job.start(
        platform_stream, legacy_stream.withColumnRenamed("id", "payment_id")
    ).awaitTermination()
    return CommandResult(
        job.read().groupBy("verdict").agg(count("*").alias("payment_count")), "true"
    )


def _parse_cutoff(text: str) -> Cutoff:
    try:
        return Cutoff(datetime.fromisoformat(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS: dict[str, dict] = {
    "a": {"help": "first folder"},
    "b": {"help": "second folder"},
    "table": {"choices": _INCREMENTAL_JOBS},
    "job": {"choices": _STREAMS},
    "--data": {"required": True, "help": "input folder"},
    "--out": {"required": True, "help": "output folder"},
    "--legacy": {"required": True, "help": "folder with the legacy payments"},
    "--extract": {"help": "folder with a legacy extract"},
    "--manifest": {
        "required": True,
        "help": "JSON object from relative path to SHA-256",
    },
    "--source": {
        "choices": build.MART_SOURCES,
        "default": "feed",
        "help": "what the input folder holds",
    },
    "--cutoff": {
        "type": _parse_cutoff,
        "help": "ISO instant with offset; default: the feed's own",
    },
    "--staging": {
        "action": "store_true",
        "help": "compare the staging tables instead of the marts",
    },
    "--days": _DATE_ARG_OPTIONS
    | {"nargs": "+", "help": "days whose start is a cutoff"},
    "--require-silence": _DATE_ARG_OPTIONS
    | {"nargs": "*", "help": "fail on any hit, or on any hit on these days"},
    "--baselines": {
        "help": "folder with a folder YYYY-MM-DD of legacy marts for each day"
    },
    "--snapshots": {
        "help": "folder with a folder YYYY-MM-DD of operational tables for each day"
    },
    "--snapshot": {"required": True, "help": "folder with the operational tables"},
    "--report": {"help": "new folder to store the report in, instead of printing it"},
    "--variants": {
        "choices": variants.ALL,
        "nargs": "+",
        "default": list(variants.ALL),
        "metavar": "NAME",
    },
    "--unused": {
        "nargs": "+",
        "default": impact.COLUMNS_MISSING_FROM_FEED,
        "metavar": "TABLE.COLUMN",
    },
    "--controls": {
        "nargs": "+",
        "default": (),
        "metavar": "TABLE.COLUMN",
        "help": "columns that may change marts",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; default: catch up and end"
    },
    "--max-files": {"type": int, "help": "files per table and micro-batch"},
}

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], CommandResult], str]
] = {
    "ingest": (_ingest, "--data"),
    "validate": (_validate, "--data --out"),
    "build": (_build, "--source --data --out --cutoff"),
    "rebuild": (_rebuild, "--data --out --cutoff"),
    "extract": (_extract, "--data --out"),
    "compare": (_compare, "a b"),
    "parity": (_parity, "--data --extract --staging"),
    "backtest": (_backtest, "--data --days --baselines"),
    "audit": (_audit, "--data --days --snapshots --require-silence"),
    "reconcile": (_reconcile, "--data --snapshot --cutoff"),
    "export": (_export, "--data --out --days"),
    "impact": (_impact, "--data --variants"),
    "matrix": (_matrix, "--data --variants --days"),
    "columns": (_columns, "--data --unused --controls"),
    "manifest": (_manifest, "--data --manifest"),
    "prove": (_prove, "--data --manifest"),
    "advance": (_advance, "table --data --out --cutoff"),
    "refresh": (_refresh, "--data --out --cutoff"),
    "stream": (_stream, "job --data --out --every --max-files"),
    "dual-write": (_dual_write, "--data --legacy --out --every --max-files"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martshift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*options.split(), "--report"]:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
