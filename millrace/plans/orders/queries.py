"""Queries over the tables ``orders``, ``lineitem`` and ``part``."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.orders import items, prices
from millrace.sources.tables import load_table


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no line items."""
    orders = load_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_orderdate", "o_custkey", "o_orderstatus"
    )
    return items.find_orders_without_items(
        orders, load_table(spark, data_dir, "lineitem")
    )


def orders_items_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their line items, keeping orders that have none."""
    orders = load_table(spark, data_dir, "orders").select("o_orderkey", "o_orderstatus")
    line_items = load_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_quantity"
    )
    return items.left_join_items(orders, line_items)


def order_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item count, total quantity and product of line numbers per order."""
    return items.aggregate_by_order(load_table(spark, data_dir, "lineitem"))


def order_pack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the greatest common divisor of each order's quantities. Spark has no built-in aggregate for this."""
    return items.compute_pack_sizes(load_table(spark, data_dir, "lineitem"))


def line_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the charges and delivery date for each line item."""
    return items.compute_charges(load_table(spark, data_dir, "lineitem"))


def max_price_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum order total per year."""
    return prices.compute_yearly_max_price(
        load_table(spark, data_dir, "orders"), "o_orderdate", "o_totalprice"
    )


def avg_price_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average retail price per part size."""
    return prices.compute_avg_price_by_size(
        load_table(spark, data_dir, "part"), "p_size", "p_retailprice"
    )
