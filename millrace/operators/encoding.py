"""Encode categorical values as numbers. Dictionaries are stored as DataFrames, so they scale to any cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column
from millrace.functions.vectors import one_hot
from millrace.operators.joins import join_lookup
from millrace.operators.materialize import Snapshot, snapshot
from millrace.operators.ordering import with_row_index

_COUNT_COLUMN = "n_rows"


class DictionaryEncoder:
    """Map the distinct non-null values of a column to consecutive zero-based indices.

    Values are indexed in ascending order, or by descending frequency if ``by_frequency`` is set.
    """

    def __init__(self, df: DataFrame, column: str, by_frequency: bool = False):
        self.column = column
        self.index = f"{column}_index"
        counts = (
            df.groupBy(column)
            .agg(F.count(column).alias(_COUNT_COLUMN))
            .where(F.col(_COUNT_COLUMN) > 0)
        )
        sort_keys = [-F.col(_COUNT_COLUMN), column] if by_frequency else [column]
        self._entries: Snapshot = snapshot(
            with_row_index(snapshot(counts), sort_keys, self.index)
        )

    @property
    def size(self) -> int:
        """The number of distinct values in the dictionary."""
        return self._entries.rows

    @property
    def entries(self) -> DataFrame:
        """One row per distinct value, with its ``<column>_index`` and its count ``n_rows``."""
        return self._entries.frame.select(self.column, self.index, _COUNT_COLUMN)

    def index_of(self, value: object) -> int | None:
        """Return the index of ``value``, or ``None`` if it is not in the dictionary."""
        entry = self.entries.where(F.col(self.column) == value).first()
        return None if entry is None else entry[self.index]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index``, which is null for null and unknown values."""
        return join_lookup(df, self._entries, self.column, "left").select(
            *df.columns, self.index
        )

    def one_hot(
        self, df: DataFrame, output_column: str, data_type: str = "int"
    ) -> DataFrame:
        """Add ``<column>_index`` and a one-hot vector in ``output_column``, without dropping any category."""
        return self.encode(df).withColumn(
            output_column, one_hot(self.index, self.size, data_type)
        )


def dummy_columns(
    prefix: str, value: ColumnOrName, levels: Sequence[str]
) -> dict[str, Column]:
    """Build a 0/1 indicator column ``<prefix>_<i>`` per level. Null and unknown values are encoded as all zeros."""
    value = as_column(value)
    return {
        f"{prefix}_{i}": value.eqNullSafe(level).cast("double")
        for i, level in enumerate(levels)
    }
