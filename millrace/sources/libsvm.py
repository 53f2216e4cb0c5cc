"""Parse labelled sparse vectors in the LIBSVM text format (``label index:value ...``).

Spark's built-in reader fails on the first malformed line. This one skips and counts malformed lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import NUMBER, is_full_match
from millrace.functions.vectors import densify
from millrace.operators.materialize import with_columns_no_pushdown

_LINE_PATTERN = rf" *+{NUMBER}(?: ++[0-9]++:{NUMBER})*+ *+"


def parse_sparse_vectors(
    lines_df: DataFrame, width: int, labels: Sequence[int] | None = None
) -> DataFrame:
    """Replace ``line`` with the parsed ``label``, ``indices`` and ``values`` columns, dropping invalid lines.

    A valid line has finite values and strictly increasing indices between 1 and ``width``. If ``labels`` is given,
    the label must also be one of them, and ``label`` is cast to an integer.
    """
    parsed_df = with_columns_no_pushdown(
        lines_df.where(is_full_match("line", _LINE_PATTERN)),
        label=F.substring_index(F.ltrim("line"), " ", 1).cast("double"),
        indices=F.regexp_extract_all("line", F.lit(" ([0-9]++):")).try_cast(
            "array<int>"
        ),
        values=F.regexp_extract_all("line", F.lit(":([^ ]++)")).cast("array<double>"),
    )
    has_infinity = F.arrays_overlap(
        F.array_append("values", F.col("label")), F.lit([float("inf"), float("-inf")])
    )
    valid_df = parsed_df.where(
        ~has_infinity & _is_increasing_in_range(F.col("indices"), width)
    ).drop("line")
    if labels is None:
        return valid_df
    return valid_df.where(F.col("label").isin(*labels)).withColumn(
        "label", F.col("label").try_cast("int")
    )


def with_dense_features(vectors_df: DataFrame, width: int) -> DataFrame:
    """Replace ``indices`` and ``values`` with a dense ``features`` array."""
    return vectors_df.withColumn("features", densify("indices", "values", width)).drop(
        "indices", "values"
    )


def _is_increasing_in_range(indices: Column, width: int) -> Column:
    with_sentinels = F.concat(F.array(F.lit(0)), indices, F.array(F.lit(width + 1)))
    return F.array_distinct(F.sort_array(with_sentinels)) == with_sentinels
