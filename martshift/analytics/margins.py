"""Gross-to-net revenue breakdown by product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martshift.functions.labels import is_refund
from martshift.functions.money import MONEY, gross_minor, money_sum, coalesce_zero
from martshift.operators.joins import lookup, union_by_name, aggregate_by_key
from martshift.operators.partitioning import Partitioning
from martshift.operators.slices import with_rank
from martshift.plans.feed import FeedWarehouse
from martshift.sources.workspace import Workspace, make_temp_path, materialize


def gross_to_net(warehouse: FeedWarehouse) -> DataFrame:
    """Compute gross revenue, discounts, allocated refunds and retained revenue per SKU, for lines with a EUR value."""
    rates = warehouse.events.rates
    lines = rates.convert(
        rates.with_exponent(warehouse.dated_lines.where("net_eur IS NOT NULL")),
        gross_minor(col("unit_price_minor"), col("quantity")),
        {"gross_eur": warehouse.rules.lines.valuation},
    )
    refunds = warehouse.rollup(
        warehouse.payments.where(is_refund()),
        "order_id",
        refund_eur=money_sum("amount_eur"),
    )
    with Workspace(warehouse.spark) as workspace:
        lines = workspace.keep(
            lines.select("order_id", "order_line_id", "sku", "gross_eur", "net_eur"),
            "lines",
        )
        sums = {
            name: coalesce_zero(money_sum(name))
            for name in ("gross_eur", "net_eur", "refunded_eur")
        }
        sku_totals = aggregate_by_key(
            union_by_name(lines, _allocate_refunds(lines, refunds, workspace)),
            ["sku"],
            sums,
        )
        report = sku_totals.join(warehouse.products, "sku", "left").selectExpr(
            *(
                "sku",
                "category",
                "gross_eur",
                f"CAST(gross_eur - net_eur AS {MONEY}) AS discount_eur",
            ),
            *("refunded_eur", f"CAST(net_eur - refunded_eur AS {MONEY}) AS kept_eur"),
        )
        return materialize(report, make_temp_path(warehouse.spark, "margins"))


def _allocate_refunds(
    lines: DataFrame, refunds: DataFrame, workspace: Workspace
) -> DataFrame:
    """Prorate each refund over its order's positive lines, using the largest remainder method to keep totals exact."""
    positive_lines = lines.where("net_eur > 0")
    refunds = refunds.where("refund_eur > 0")
    refunded = Partitioning.measured("order_id", lines).lookup(
        positive_lines, refunds, "order_line_id", how="inner"
    )
    in_cents = [
        f"CAST({name}_eur * 100 AS DECIMAL(18,0)) AS {name}"
        for name in ("net", "refund")
    ]
    refunded = workspace.keep(
        refunded.selectExpr("order_id", "order_line_id", "sku", *in_cents), "refunded"
    )
    order_totals = aggregate_by_key(refunded, ["order_id"], {"whole": F.sum("net")})
    shares = lookup(refunded, order_totals, "order_id", "inner").selectExpr(
        *("order_id", "sku", "refund", "refund * net div whole AS share"),
        "struct(-(refund * net % whole) AS shortfall, order_line_id) AS claim",
    )
    shares = workspace.keep(shares, "shares")
    unallocated = aggregate_by_key(
        shares, ["order_id"], {"leftover": F.max("refund") - F.sum("share")}
    )
    ranked = lookup(
        with_rank(shares, "order_id", "claim", "rank"), unallocated, "order_id", "inner"
    )
    return ranked.selectExpr(
        "sku",
        f"CAST((share + IF(rank <= leftover, 1, 0)) * 0.01 AS {MONEY}) AS refunded_eur",
    )
