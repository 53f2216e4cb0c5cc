"""Operations on vectors stored as plain numeric arrays, for portability across file formats and SQL clients."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, array_literal, as_column


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def norm(vector: ColumnOrName, p: float = 2.0) -> Column:
    """Compute the ``p``-norm (Euclidean by default)."""
    if p == 2:
        return F.sqrt(
            F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
        )
    return F.pow(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x), p)), 1 / p
    )


def cosine_similarity(vector: ColumnOrName, target: Sequence[float]) -> Column:
    """Return the cosine similarity to a constant ``target`` vector, or null for a zero vector."""
    target_col = array_literal(target, "double")
    return F.try_divide(
        dot(vector, target_col), norm(vector) * sum(x * x for x in target) ** 0.5
    )


def max_abs(vector: ColumnOrName) -> Column:
    """Return the maximum absolute value, treating NaN as greater than infinity."""
    return F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))


def is_finite_nonzero_vector(vector: ColumnOrName, size: int) -> Column:
    """Check that a vector has exactly ``size`` elements, all finite and at least one nonzero."""
    magnitude = max_abs(vector)
    is_complete = (F.array_size(vector) == size) & F.forall(
        vector, lambda x: x.isNotNull()
    )
    return is_complete & (magnitude > 0) & (magnitude < float("inf"))


def one_hot(index: ColumnOrName, size: int, data_type: str = "int") -> Column:
    """One-hot encode a zero-based ``index`` as a vector of length ``size``. A null index yields all zeros."""
    index = as_column(index).cast("int")
    zero = F.lit(0).cast(data_type)
    one = F.lit(1).cast(data_type)
    encoded = F.concat(
        F.array_repeat(zero, index),
        F.array(one),
        F.array_repeat(zero, size - 1 - index),
    )
    return F.coalesce(encoded, F.array_repeat(zero, size))


def densify(indices: ColumnOrName, values: ColumnOrName, size: int) -> Column:
    """Convert a sparse vector with ascending one-based indices to a dense array, filling gaps with zeros."""
    zero = F.lit(0.0)

    def zero_pad_value(index: Column, position: Column) -> Column:
        prev_index = F.coalesce(F.get(indices, position - 1), F.lit(0))
        return F.array_append(
            F.array_repeat(zero, index - prev_index - 1), F.get(values, position)
        )

    last_index = F.coalesce(F.array_max(indices), F.lit(0))
    return F.concat(
        F.flatten(F.transform(indices, zero_pad_value)),
        F.array_repeat(zero, size - last_index),
    )
