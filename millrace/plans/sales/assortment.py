"""Product assortment and prices by outlet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.pairs import tiled_cross_join

_KEY_COLUMNS = ["outlet_identifier", "item_type"]


def build_outlet_type_grid(sales: DataFrame) -> DataFrame:
    """Cross join all outlets with all product types, including types that an outlet does not sell."""
    outlets, item_types = (
        sales.select(name).dropna().distinct() for name in _KEY_COLUMNS
    )
    return tiled_cross_join(outlets, item_types)


def merge_prices(sales: DataFrame, old_file: str, new_file: str) -> DataFrame:
    """Return the latest record per outlet and product type from ``new_file``, falling back to ``old_file``.

    ``old_mrp`` is the old record's price, or 0 if there is no old record. ``is_unchanged`` is true if both records
    exist and match. Prices are merged per key, so an outlet's full price map is never held in memory.
    """

    def get_latest_record(file_name: str) -> Column:
        position = F.when(F.col("file_name") == file_name, F.col("line_id"))
        return F.max_by(F.struct("item_identifier", "item_mrp"), position)

    old, new = F.col("old"), F.col("new")
    return (
        sales.dropna(subset=_KEY_COLUMNS)
        .where(F.col("file_name").isin(old_file, new_file))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            get_latest_record(old_file).alias("old"),
            get_latest_record(new_file).alias("new"),
        )
        .withColumn("winner", F.coalesce(new, old))
        .select(
            *_KEY_COLUMNS,
            "winner.*",
            F.when(old.isNull(), 0.0).otherwise(old["item_mrp"]).alias("old_mrp"),
            F.coalesce(old == new, F.lit(False)).alias("is_unchanged"),
        )
    )
