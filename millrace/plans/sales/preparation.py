"""Feature engineering for raw sales data: imputation, recoding and one-hot encoding."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import null_safe_isin
from millrace.functions.containers import recode
from millrace.operators.cleaning import fill_by_group, fill_with_mean
from millrace.operators.encoding import dummy_columns
from millrace.operators.profiling import aggregate_per_column

TARGET = "item_outlet_sales"
SALES_YEAR = 2013

# Values treated as missing in each column.
MISSING_VALUE_MARKERS = {
    "item_weight": [None],
    "item_visibility": [0.0],
    "outlet_size": [None, "", "NA"],
}

# Outlet types grouped by their typical size, used to impute missing sizes.
DEFAULT_OUTLET_SIZES = {
    "Small": ["Grocery Store", "Supermarket Type1"],
    "Medium": ["Supermarket Type2", "Supermarket Type3"],
}

# Item identifier prefixes for each product family, and aliases for each fat content category.
FAMILY_PREFIXES = {"Drinks": ["DR"], "Food": ["FD"], "Non-Consumable": ["NC"]}
FAT_CONTENT_ALIASES = {
    "Low Fat": ["LF", "Low Fat", "low fat"],
    "Regular": ["reg", "Regular"],
}

# Levels of each categorical column, in one-hot encoding order.
CATEGORY_LEVELS = {
    "outlet_type": [
        "Grocery Store",
        "Supermarket Type1",
        "Supermarket Type2",
        "Supermarket Type3",
    ],
    "outlet_size": ["High", "Small", "Medium"],
    "outlet_location_type": ["Tier 1", "Tier 2", "Tier 3"],
    "item_family": list(FAMILY_PREFIXES),
    "item_fat": list(FAT_CONTENT_ALIASES),
}

NUMERIC_FEATURES = ("item_weight", "item_visibility", "item_mrp", "outlet_years")
FEATURES = (
    *NUMERIC_FEATURES,
    *(
        f"{name}_{i}"
        for name, levels in CATEGORY_LEVELS.items()
        for i in range(len(levels))
    ),
)

Recoders = Mapping[str, Callable[[Column], Column]]


def impute(sales: DataFrame) -> DataFrame:
    """Impute missing weight and visibility with the column mean, and outlet size with the outlet type's default."""
    imputed = fill_with_mean(
        sales,
        {
            name: MISSING_VALUE_MARKERS[name]
            for name in ("item_weight", "item_visibility")
        },
    )
    return fill_by_group(
        imputed,
        "outlet_size",
        MISSING_VALUE_MARKERS["outlet_size"],
        "outlet_type",
        DEFAULT_OUTLET_SIZES,
    )


def build_missing_value_report(sales: DataFrame) -> DataFrame:
    """Count missing values before and after imputation for each column that ``impute`` fills."""
    flagged = sales.withColumns(
        {
            f"{name}_before": null_safe_isin(name, markers)
            for name, markers in MISSING_VALUE_MARKERS.items()
        }
    )

    def count_missing(name: str) -> dict[str, Column]:
        return {
            "n_before": F.count_if(f"{name}_before"),
            "n_after": F.count_if(null_safe_isin(name, MISSING_VALUE_MARKERS[name])),
        }

    return aggregate_per_column(
        impute(flagged), list(MISSING_VALUE_MARKERS), count_missing
    )


def with_derived_columns(sales: DataFrame) -> DataFrame:
    """Add ``item_family``, ``item_fat`` (normalised fat content) and ``outlet_years`` (outlet age)."""
    return sales.withColumns(
        {
            "item_family": recode(
                F.substring("item_identifier", 1, 2), FAMILY_PREFIXES
            ),
            "item_fat": recode("item_fat_content", FAT_CONTENT_ALIASES),
            "outlet_years": SALES_YEAR
            - F.col("outlet_establishment_year").cast("double"),
        }
    )


def features(sales: DataFrame, recoders: Recoders | None = None) -> DataFrame:
    """Build the model features and return them with ``line_id`` and the target.

    ``recoders`` optionally maps raw column names to functions that are applied first, e.g. to fix misspellings.
    Use ``operators.custom.make_udf`` to create a recoder from a plain Python function.
    """
    recoded = sales.withColumns(
        {name: recoder(F.col(name)) for name, recoder in (recoders or {}).items()}
    )
    feature_columns = {name: F.coalesce(name, F.lit(0.0)) for name in NUMERIC_FEATURES}
    for name, levels in CATEGORY_LEVELS.items():
        feature_columns |= dummy_columns(name, name, levels)
    return (
        with_derived_columns(impute(recoded))
        .withColumns(feature_columns)
        .select("line_id", *FEATURES, TARGET)
    )


def split_by_target(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training set (non-null target) and a test set (null target)."""
    return df.where(F.col(TARGET).isNotNull()), df.where(F.col(TARGET).isNull())
