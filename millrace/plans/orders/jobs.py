"""Jobs for order, price and listing CSV files. Field indices are zero-based."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import to_integer, to_number
from millrace.functions.text import format_tuple
from millrace.plans.orders.items import find_orders_without_items
from millrace.plans.orders.prices import (
    compute_avg_price_by_size,
    compute_yearly_max_price,
)
from millrace.sources.delimited import (
    read_delimited,
    read_fields_by_position,
    write_delimited,
)
from millrace.sources.text_files import write_lines

ORDER_SCHEMA = "o_orderkey bigint, o_orderdate timestamp_ntz, o_custkey bigint, o_orderstatus string"


def find_empty_orders(
    spark: SparkSession, orders: str, items: str, output: str, *, order_field: int = 1
) -> None:
    """Write the orders that have no line items. Neither input has a header."""
    item_keys = read_fields_by_position(spark, items, {"key": order_field}).select(
        to_integer("key", "bigint").alias("l_orderkey")
    )
    write_delimited(
        find_orders_without_items(
            read_delimited(spark, orders, ORDER_SCHEMA), item_keys
        ),
        output,
    )


def find_yearly_highs(
    spark: SparkSession, prices: str, output: str, *, price_field: int = 1
) -> None:
    """Write a '(year, max price)' line per year. The input has no header and its first field is a date."""
    raw_df = read_fields_by_position(spark, prices, {"day": 0, "price": price_field})
    parsed_df = raw_df.select(
        F.col("day").try_cast("date").alias("day"), to_number("price").alias("price")
    )
    write_lines(
        compute_yearly_max_price(parsed_df, "day", "price"),
        format_tuple("price_year", "max_price"),
        output,
    )


def average_listings(
    spark: SparkSession,
    listings: str,
    output: str,
    *,
    price_field: int = 2,
    size_field: int = 3
) -> None:
    """Write the average price per size, such as bedroom count. Header lines have no numeric price and are skipped."""
    raw_df = read_fields_by_position(
        spark, listings, {"price": price_field, "size": size_field}
    )
    parsed_df = raw_df.select(
        to_integer("size").alias("size"), to_number("price").alias("price")
    )
    write_delimited(
        compute_avg_price_by_size(parsed_df, "size", "price").orderBy("size"),
        output,
        header=True,
    )
