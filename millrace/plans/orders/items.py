"""Joins, aggregations and charge calculations for orders and line items."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import add_days
from millrace.functions.numeric import product_agg, tiered_charge
from millrace.operators.custom import reduce_by_key
from millrace.operators.joins import join_children

# Pricing rules: a fee with a lower rate for large amounts, tax, and a flat delivery charge waived for expensive items.
BASE_FEE_RATE = 0.10
FEE_RATE_TIERS = {1000: 0.05}
TAX_RATE = 0.10
DELIVERY_CHARGE = 50
FREE_DELIVERY_UNIT_PRICE = 500
FREE_DELIVERY_STATUS = "O"


def find_orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders with no line items. Join keys are deduplicated first to avoid skew from large orders."""
    order_keys = items.select(F.col("l_orderkey").alias("o_orderkey")).distinct()
    return orders.join(order_keys, "o_orderkey", "anti")


def left_join_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Left join orders to their line items. An order without items yields one row with ``has_item`` set to false."""
    return join_children(
        orders,
        items.withColumnRenamed("l_orderkey", "o_orderkey"),
        "o_orderkey",
        "has_item",
    )


def aggregate_by_order(items: DataFrame) -> DataFrame:
    """Compute the item count, total quantity and product of line numbers per order.

    For a custom reducer, see ``operators.custom.reduce_by_key``, as used by ``compute_pack_sizes``.
    """
    return items.groupBy("l_orderkey").agg(
        F.count("*").alias("n_items"),
        F.sum("l_quantity").alias("quantity_sum"),
        product_agg("l_linenumber").alias("line_product"),
    )


def compute_pack_sizes(items: DataFrame) -> DataFrame:
    """Compute ``pack_size``, the greatest common divisor of each order's integer quantities, or null if it has none."""
    quantity = F.col("l_quantity").try_cast("int")
    abs_quantity = F.when(
        quantity == F.col("l_quantity"), F.abs(quantity.cast("bigint"))
    )
    return reduce_by_key(
        items.select("l_orderkey", abs_quantity.alias("pack_size")),
        ["l_orderkey"],
        "pack_size",
        np.gcd,
    )


def compute_charges(items: DataFrame) -> DataFrame:
    """Compute each line item's fee, amount including tax, delivery charge and delivery date."""
    amount = F.col("l_extendedprice")
    exceeds_price_threshold = amount > F.col("l_quantity") * FREE_DELIVERY_UNIT_PRICE
    has_free_delivery = (
        F.col("l_linestatus") == FREE_DELIVERY_STATUS
    ) | exceeds_price_threshold
    return items.select(
        "l_orderkey",
        "l_linenumber",
        tiered_charge(amount, BASE_FEE_RATE, FEE_RATE_TIERS).alias("fee"),
        (amount + amount * TAX_RATE).alias("taxed_amount"),
        F.when(has_free_delivery, 0)
        .otherwise(DELIVERY_CHARGE)
        .alias("delivery_charge"),
        add_days("l_shipdate", 1).alias("delivery_date"),
    )
