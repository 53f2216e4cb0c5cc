"""Joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from millrace.functions.columns import null_safe_isin
from millrace.operators.materialize import Snapshot, snapshot
from millrace.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    get_task_slots,
)

HOT_KEY_SAMPLE_FRACTION = 0.01

# Salts are hash-partitioned, so an even load requires several salts per task.
MIN_SALTS = 256

# Up to this lookup size per task, use a shuffled hash join to avoid sorting the fact table.
MAX_HASHED_BYTES_PER_TASK = 32 * 2**20

_KEY = "_other_key"
_SALT = "_salt"
_OTHER_SALT = "_other_salt"


def can_broadcast(table: Snapshot) -> bool:
    """Return whether a table's measured size is within the session's broadcast threshold."""
    return table.size_bytes <= get_broadcast_threshold(table.frame.sparkSession)


def find_hot_keys(df: DataFrame, key: str, weight: str | None = None) -> list:
    """Return the values of ``key`` that exceed half of a task's share of the rows (at most two per task).

    Frequencies are estimated from a sample, unless ``df`` already has one row per key with its row count
    in the ``weight`` column. The choice of hot keys only affects a join's load balance, never its result.
    """
    if weight is None:
        counts = (
            df.select(key)
            .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(key)
            .agg(F.count("*").alias("_n"))
        )
    else:
        counts = df.select(key, F.col(weight).alias("_n"))
    max_hot_keys = 2 * get_task_slots(df.sparkSession)
    hot_key_counts = counts.where(
        F.col("_n") > counts.agg(F.sum("_n") / max_hot_keys).scalar()
    )
    return [row[key] for row in hot_key_counts.select(key).collect()]


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | Snapshot,
    key: str,
    how: str = "inner",
    *,
    null_safe: bool = False,
    weight: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table that has few rows per key.

    The lookup is materialized once and measured. If it is within the broadcast threshold, the fact table
    is not shuffled; otherwise the join is salted. ``how`` is inner, left, semi or anti.
    ``weight`` optionally names a lookup column with the fact row count per key, which avoids sampling.
    ``tasks`` overrides the session's shuffle partition count, so a shuffle join can be sized to the data.
    """
    lookup = lookup if isinstance(lookup, Snapshot) else snapshot(lookup)
    if can_broadcast(lookup):
        right = F.broadcast(lookup.frame.withColumnRenamed(key, _KEY))
        return facts.join(right, _join_condition(key, null_safe), how).drop(_KEY)
    hot_keys = (
        find_hot_keys(lookup.frame, key, weight)
        if weight
        else find_hot_keys(facts, key)
    )
    right = (
        lookup.frame.select(key).distinct() if how in ("semi", "anti") else lookup.frame
    )
    can_hash = lookup.size_bytes <= MAX_HASHED_BYTES_PER_TASK * (
        tasks or get_shuffle_partitions(facts.sparkSession)
    )
    right = right.hint("shuffle_hash" if can_hash else "merge")
    return _salted_join(facts, right, key, hot_keys, how, null_safe, tasks).drop(_KEY)


def join_role_playing_dimension(
    facts: DataFrame, dimension: Snapshot, key: str, roles: Mapping[str, str]
) -> DataFrame:
    """Inner-join one dimension in several roles, such as an airport as origin and as destination.

    ``roles`` maps each foreign key in ``facts`` to the suffix added to the dimension's non-key columns.
    """
    for foreign_key, suffix in roles.items():
        names = [
            foreign_key if name == key else name + suffix
            for name in dimension.frame.columns
        ]
        facts = join_lookup(facts, dimension.renamed(names), foreign_key)
    return facts


def join_children(
    parents: DataFrame, children: DataFrame, key: str, matched_column: str
) -> DataFrame:
    """Left-join parents to their children, setting ``matched_column`` to false for unmatched parents.

    Spark cannot split skewed partitions on the right side of a left join, so without salting a single
    task would process all children of a hot parent key.
    """
    hot_keys = [value for value in find_hot_keys(children, key) if value is not None]
    children = children.where(F.col(key).isNotNull()).withColumn(
        matched_column, F.lit(True)
    )
    joined = _salted_join(children, parents, key, hot_keys, "right", null_safe=False)
    # A parent with a hot key is known to have children, so drop its unmatched replicas.
    joined = joined.where(
        F.col(matched_column).isNotNull() | ~null_safe_isin(_KEY, hot_keys)
    )
    return joined.withColumns(
        {key: F.col(_KEY), matched_column: F.col(matched_column).isNotNull()}
    ).select(*parents.columns, *[name for name in children.columns if name != key])


def _salted_join(
    facts: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: Sequence,
    how: str,
    null_safe: bool,
    tasks: int | None = None,
) -> DataFrame:
    """Join by salting the hot keys in ``facts`` and replicating their rows in ``right`` once per salt."""
    right = right.withColumnRenamed(key, _KEY)
    if not hot_keys:
        return _maybe_repartition(facts, tasks, key).join(
            _maybe_repartition(right, tasks, _KEY), _join_condition(key, null_safe), how
        )
    n_salts = max(4 * get_task_slots(facts.sparkSession), MIN_SALTS)
    # Column values distinguish rows within a partition, and the partition ID distinguishes duplicates across
    # partitions. Unlike a random salt, both are deterministic across task retries.
    hash_columns = [
        field.name
        for field in facts.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    salt = F.when(
        null_safe_isin(key, hot_keys),
        F.pmod(F.hash(F.spark_partition_id(), *hash_columns), F.lit(n_salts)),
    ).otherwise(0)
    max_salt = F.when(null_safe_isin(_KEY, hot_keys), n_salts - 1).otherwise(0)
    replicated = right.withColumn(
        _OTHER_SALT, F.explode(F.sequence(F.lit(0), max_salt))
    )
    condition = _join_condition(key, null_safe) & (F.col(_SALT) == F.col(_OTHER_SALT))
    salted = _maybe_repartition(facts.withColumn(_SALT, salt), tasks, key, _SALT)
    return salted.join(
        _maybe_repartition(replicated, tasks, _KEY, _OTHER_SALT), condition, how
    ).drop(_SALT, _OTHER_SALT)


def _maybe_repartition(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return df.repartition(tasks, *keys) if tasks else df


def _join_condition(key: str, null_safe: bool) -> Column:
    return (
        F.col(key).eqNullSafe(F.col(_KEY)) if null_safe else F.col(key) == F.col(_KEY)
    )
