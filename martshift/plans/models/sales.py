"""Sales models: order lines by day, order, product and category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, count, octet_length

from martshift.functions.money import discount_ratio, money_sum
from martshift.operators.joins import scoped_join
from martshift.operators.partitioning import Partitioning, fits_shuffle_partitions
from martshift.plans.warehouse import Warehouse

MAX_BROADCAST_CATALOG_BYTES = 32 << 20

# Approximate per-row hash table overhead, excluding string data.
_ROW_BYTES = 80


def line_revenue(warehouse: Warehouse) -> DataFrame:
    """Return lines for orders visible at the cutoff, with the order date as ``day``."""
    columns = ("order_id", "day", "sku", "quantity", "currency", "net_eur")
    return warehouse.dated_lines.select(*warehouse.keys("order_line_id"), *columns)


def revenue_and_orders(warehouse: Warehouse, *keys: str) -> DataFrame:
    """Aggregate the dated lines into ``revenue_eur`` and a distinct order count by ``keys``."""
    per_order = warehouse.lines_per_order(*keys, net_eur=money_sum("net_eur"))
    return warehouse.rollup(
        per_order, *keys, revenue_eur=money_sum("net_eur"), order_count=count("*")
    )


def daily_line_revenue(warehouse: Warehouse) -> DataFrame:
    """Aggregate net line revenue by day, with the number of orders that have lines."""
    return revenue_and_orders(warehouse, "day").withColumnRenamed(
        "revenue_eur", "net_revenue_eur"
    )


def discount_rates(lines: DataFrame) -> DataFrame:
    """Compute each line's discount as a fraction of its gross value."""
    rate = discount_ratio(
        col("discount_minor"), col("unit_price_minor"), col("quantity")
    )
    columns = (
        "order_line_id",
        "order_id",
        "sku",
        "quantity",
        "unit_price_minor",
        "discount_minor",
    )
    return lines.select(*columns, rate.alias("discount_rate"))


def order_sku_summary(warehouse: Warehouse) -> DataFrame:
    """Aggregate quantity and net value by order and SKU."""
    return warehouse.lines_per_order(
        "sku", sku_quantity=F.sum("quantity"), sku_net_eur=money_sum("net_eur")
    )


def product_lines(warehouse: Warehouse) -> DataFrame:
    """Enrich order lines with product name and category, which are null for SKUs missing from the catalog.

    Triggers a Spark job to estimate the catalog size. A small catalog is broadcast, and a larger one is joined in
    partitions of bounded size.
    """
    lines = warehouse.order_lines
    products = warehouse.products.withColumnRenamed("name", "product_name")
    row_bytes = (
        octet_length(concat_ws("", "sku", "product_name", "category")) + _ROW_BYTES
    )
    if (products.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_CATALOG_BYTES:
        lines = lines.join(broadcast(products), warehouse.product_key, "left")
    else:
        sku_column, *scope = warehouse.product_key
        partitioning = Partitioning.measured(sku_column, warehouse.line_skus, products)
        lines = partitioning.lookup(lines, products, "order_line_id", scope)
    columns = ("order_id", "sku", "product_name", "category", "quantity", "net_eur")
    return lines.select(*warehouse.keys("order_line_id"), *columns)


def product_sales(warehouse: Warehouse, lines: DataFrame, *keys: str) -> DataFrame:
    """Sum ``units_sold`` and ``revenue_eur`` by ``keys`` and SKU. Category is null for SKUs not in the catalog."""
    sales = _aggregate_product_sales(warehouse, lines, keys, "left")
    return sales.select(
        *warehouse.keys(*keys, "sku"), "category", "units_sold", "revenue_eur"
    )


def product_daily_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate units and revenue by product and day."""
    renames = {"units_sold": "daily_units", "revenue_eur": "daily_revenue_eur"}
    return product_sales(warehouse, warehouse.dated_lines, "day").withColumnsRenamed(
        renames
    )


def category_summary(warehouse: Warehouse) -> DataFrame:
    """Aggregate units and revenue by category, excluding SKUs missing from the catalog."""
    return warehouse.rollup(
        _aggregate_product_sales(warehouse, warehouse.order_lines, (), "inner"),
        "category",
        category_units=F.sum("units_sold"),
        category_revenue_eur=money_sum("revenue_eur"),
    )


def _aggregate_product_sales(
    warehouse: Warehouse, lines: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Aggregate lines by ``keys`` and SKU, then join the catalog. Aggregating first avoids join skew from hot SKUs.

    The SKU count is evaluated eagerly. If there are too many for the session's shuffle partitions, the aggregation
    and join use partitions of bounded size. This skips map-side aggregation, which gains little at high cardinality.
    """
    lines = lines.withColumnsRenamed(
        {"quantity": "units_sold", "net_eur": "revenue_eur"}
    )
    aggs = {"units_sold": F.sum("units_sold"), "revenue_eur": money_sum("revenue_eur")}
    if fits_shuffle_partitions(warehouse.spark, warehouse.sku_count):
        return warehouse.rollup(lines, "sku", *keys, **aggs).join(
            warehouse.products, warehouse.product_key, how
        )
    sku_column, *scope = warehouse.product_key
    partitioning = Partitioning.measured(
        sku_column, warehouse.line_skus, warehouse.products
    )
    sales = partitioning.summed(lines, "order_line_id", warehouse.keys(*keys), aggs)
    # Hint a shuffle hash join, or Spark would broadcast even a huge catalog if its files compress well.
    products = warehouse.products.repartition(partitioning.tasks, sku_column).hint(
        "shuffle_hash"
    )
    return scoped_join(sales, products, sku_column, scope, how)
