"""Profile and validate a feed delivery, flagging rows that a build would drop, mislabel or fail to convert to EUR."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from martshift.concurrency import run_concurrently, shared
from martshift.errors import SourceError
from martshift.operators.joins import labels, lookup, union_by_name, aggregate_by_key
from martshift.operators.timeline import Timeline
from martshift.plans.events import FeedEvents, get_delivery_cutoff
from martshift.plans.rules import Rules
from martshift.sources.folders import SourceFolder, publish
from martshift.sources.schemas import (
    FEED_EVENT_TIME,
    FEED_NULLABLE_COLUMNS,
    FEED_UNIQUE_KEYS,
    FEED_ACCEPTED_VALUES,
)
from martshift.sources.workspace import Workspace

# The rules that each table is checked against.
TABLE_RULES = {
    "customer_versions": ("overlapping_version",),
    "customer_status_events": ("bad_value", "unknown_account"),
    "platform_orders": ("unknown_account",),
    "order_lines": ("unknown_order", "unknown_currency", "no_rate", "unknown_sku"),
    "payment_events": ("bad_value", "unknown_order", "unknown_currency", "no_rate"),
    "order_lifecycle_events": ("bad_value", "unknown_order"),
    "order_promo_applications": ("unknown_order",),
    "shipments": ("unknown_order",),
    "fx_daily": ("unknown_currency",),
}


def describe_delivery(spark: SparkSession, data: str) -> DataFrame:
    """Count each feed table's total rows, distinct rows, and distinct rows at or after the cutoff."""
    feed = SourceFolder(spark, data).verified()
    cutoff = get_delivery_cutoff(feed).literal

    def count_occurrences(name: str) -> DataFrame:
        is_tail = (
            col(FEED_EVENT_TIME[name]) >= cutoff
            if name in FEED_EVENT_TIME
            else lit(False)
        )
        counts_df = feed[name].groupBy(*feed[name].columns).count()
        return counts_df.select(
            lit(name).alias("table_name"), "count", is_tail.alias("is_tail")
        )

    all_tables_df = labels(spark, ["table_name"], [[name] for name in feed])
    aggregations = {
        "row_count": expr("coalesce(sum(count), 0)"),
        "distinct_rows": count("count"),
        "tail_rows": when(
            col("table_name").isin(*FEED_EVENT_TIME), count_if("is_tail")
        ),
    }
    return aggregate_by_key(
        union_by_name(*map(count_occurrences, feed), all_tables_df),
        ["table_name"],
        aggregations,
    )


def validate_feed(spark: SparkSession, data: str, quarantine: str) -> DataFrame:
    """Copy each table's invalid rows to ``quarantine``, once per violated ``rule``, and return the violation counts.

    Nulls in required columns and duplicate catalog keys raise an error instead. The feed is not modified.
    """
    feed = SourceFolder(spark, data).verified()
    run_concurrently(spark, feed, lambda name: _check_constraints(name, feed[name]))
    with Workspace(spark) as workspace:
        validator = _RowValidator(FeedEvents(spark, feed, workspace=workspace))
        quarantined = publish(feed, quarantine, TABLE_RULES, validator.offenders)

    violation_dfs = [
        df.selectExpr("rule", f"'{name}' AS table_name", "1 AS bad")
        for name, df in quarantined.items()
    ]
    rule_table_pairs = [
        (rule, name) for name, rules in TABLE_RULES.items() for rule in rules
    ]
    all_rules_df = labels(spark, ["rule", "table_name"], rule_table_pairs)
    return aggregate_by_key(
        union_by_name(*violation_dfs, all_rules_df),
        all_rules_df.columns,
        {"bad_rows": count("bad")},
    )


def _check_constraints(name: str, table: DataFrame) -> None:
    required = [
        column
        for column in table.columns
        if column not in FEED_NULLABLE_COLUMNS.get(name, ())
    ]
    # Parquet stores null counts per row group, so this filter reads no data if the table is valid.
    invalid_row = table.where(
        " OR ".join(f"{column} IS NULL" for column in required)
    ).first()
    if invalid_row:
        raise SourceError(
            f"column {name}.{next(column for column in required if invalid_row[column] is None)} holds nulls"
        )
    if name in FEED_UNIQUE_KEYS:
        duplicate = (
            table.groupBy(FEED_UNIQUE_KEYS[name]).count().where("count > 1").first()
        )
        if duplicate:
            raise SourceError(
                f"column {name}.{FEED_UNIQUE_KEYS[name]} repeats {duplicate[0]!r}"
            )


class _RowValidator:
    """Row-level checks. Each rule has a method of the same name that returns enriched rows and a failure condition."""

    def __init__(self, events: FeedEvents):
        self._events = events
        self._feed = events.feed

    def offenders(self, table: str) -> DataFrame:
        """Return a table's distinct invalid rows, once per violated rule. All rules are evaluated in a single pass."""
        rows = self._feed[table]
        rules = TABLE_RULES[table]
        for rule in rules:
            rows, is_invalid = getattr(self, rule)(table, rows)
            rows = rows.withColumn(rule, when(is_invalid, rule))
        violated_rule = explode(array(*rules)).alias("rule")
        return (
            rows.select(violated_rule, *self._feed[table].columns)
            .where("rule IS NOT NULL")
            .distinct()
        )

    def bad_value(self, table: str, rows: DataFrame) -> tuple[DataFrame, Column]:
        column, accepted_values = FEED_ACCEPTED_VALUES[table]
        return rows, ~col(column).isin(*accepted_values)

    def unknown_order(self, _table: str, rows: DataFrame) -> tuple[DataFrame, Column]:
        return lookup(rows, self._orders, "order_id"), isnull("placed_at_utc")

    def unknown_account(self, _table: str, rows: DataFrame) -> tuple[DataFrame, Column]:
        accounts_df = (
            self._feed["customer_versions"]
            .selectExpr("customer_id", "true AS is_account")
            .distinct()
        )
        return lookup(rows, accounts_df, "customer_id"), expr(
            "customer_id IS NOT NULL AND is_account IS NULL"
        )

    def unknown_sku(self, _table: str, rows: DataFrame) -> tuple[DataFrame, Column]:
        products_df = self._feed["products"].selectExpr("sku", "true AS is_product")
        return lookup(rows, products_df, "sku"), isnull("is_product")

    def unknown_currency(
        self, _table: str, rows: DataFrame
    ) -> tuple[DataFrame, Column]:
        return self._events.rates.with_exponent(rows, keep_unlisted=True), isnull(
            "exponent"
        )

    def no_rate(self, table: str, rows: DataFrame) -> tuple[DataFrame, Column]:
        """Flag rows that the build keeps but that have no FX rate. Must run after the order and currency lookups."""
        valuation = (
            Rules().lines.valuation if table == "order_lines" else Rules().payments
        )
        is_before_cutoff = col("committed_at") < self._events.cutoff.literal
        is_staged = (
            is_before_cutoff & isnotnull("exponent") & isnotnull(valuation.priced_at)
        )
        return self._events.rates.convert(
            rows, lit(0), {"eur": valuation}
        ), is_staged & isnull("eur")

    def overlapping_version(
        self, _table: str, rows: DataFrame
    ) -> tuple[DataFrame, Column]:
        timeline = Timeline.measured("customer_id", "valid_from", census=rows)
        overlaps = expr("next_from IS NOT NULL AND (valid_to <= next_from) IS NOT TRUE")
        return timeline.with_next_time(rows.distinct(), "next_from"), overlaps

    @shared
    def _orders(self) -> DataFrame:
        return self._events.keep(
            self._events.all_orders.select("order_id", "placed_at_utc"), "orders"
        )
