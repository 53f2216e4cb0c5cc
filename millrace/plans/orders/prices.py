"""Aggregations over price series and listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.profiling import totals_by_key


def compute_yearly_max_price(df: DataFrame, date_col: str, price_col: str) -> DataFrame:
    """Compute ``max_price`` per ``price_year``. Rows with a missing date or price are skipped."""
    valid_df = df.dropna(subset=[date_col, price_col])
    return valid_df.groupBy(F.year(date_col).alias("price_year")).agg(
        F.max(price_col).alias("max_price")
    )


def compute_avg_price_by_size(
    listings: DataFrame, size_col: str, price_col: str
) -> DataFrame:
    """Compute the listing count, total price and average price per size, excluding null prices."""
    totals = totals_by_key(
        listings.where(F.col(price_col).isNotNull()), [size_col], price_col
    )
    return totals.toDF(size_col, "n_listings", "total_price", "avg_price")
