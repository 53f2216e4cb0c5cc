"""Resample corpus sources to target weights using pivotal dependent rounding. Uses only built-in Spark functions.

A source's target gives each of its documents a fractional expected copy count. Rounding these independently would let
the source's total drift from the target. The pivotal method (Deville and Tille, 1998) pairs two fractions and randomly
transfers mass, measured in words, until one of them is 0 or 1. This preserves their total mass and both expectations.
The residual is then paired with the next fraction. Here this runs as a tree reduction: small groups are reduced in
parallel, then the residuals of neighbouring groups, and so on, so no task has to hold an entire source.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import evaluate_once, nulls_last
from millrace.llm.rows import (
    join_results,
    content_hash,
    doc_id_or_surrogate,
    temp_column_name,
    text_or_empty,
)
from millrace.llm.words import split_words
from millrace.operators.joins import join_lookup
from millrace.operators.materialize import Snapshot, checkpoint, snapshot
from millrace.operators.ordering import with_row_index, with_running_sums

FAN_IN = 64

_ROW_KEY = ["doc_id", "content_hash"]


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Return an expression that looks up the weight by source name, falling back to ``default``."""
    weight_map = F.create_map(
        *[
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    return F.coalesce(weight_map[F.col("source")], F.lit(default))


def cycling_weights(*weights: float) -> Column:
    """Return an expression that assigns ``weights`` to sources round-robin, in ``source_rank`` order."""
    return F.get(
        F.lit(list(map(float, weights))),
        (F.col("source_rank") % len(weights)).cast("int"),
    )


def with_copy_counts(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    A budget of ``share`` times the total word count is allocated to sources in proportion to ``weight``, an expression
    over ``source`` and ``source_rank`` (zero-based, in code point order). Each target is capped at ``max_copies`` times
    the source's size, and the excess is redistributed to the other sources by weight. A source's final residual is
    rounded to the nearest integer, so its word count is within half a document of the target. All randomness comes
    from hashing ids, texts and ``seed``, so results are deterministic.

    A null source is treated as its own source and ranks last. Sources without a positive weight and texts without
    words get no copies. Rows with the same id, source and text are rounded as one document of their combined size.
    """
    return join_results(
        docs, _plan_copy_counts(docs, weight, share, max_copies, seed, fan_in), "source"
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus, emitting each row as many times as ``with_copy_counts`` assigns. Columns are unchanged."""
    copies_col = temp_column_name()
    plan = _plan_copy_counts(docs, weight, share, max_copies, seed, FAN_IN).select(
        *_ROW_KEY, F.col("copies").alias(copies_col)
    )
    return (
        join_results(docs, plan, "source")
        .withColumn(copies_col, F.explode(F.array_repeat(copies_col, copies_col)))
        .drop(copies_col)
    )


def _plan_copy_counts(
    docs: DataFrame,
    weight: Column,
    share: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("A node of the reduction tree joins at least two branches")
    source = F.col("source").cast("string")
    doc_sizes = docs.select(
        doc_id_or_surrogate().alias("doc_id"),
        content_hash("source").alias("content_hash"),
        source.alias("source"),
        F.size(split_words(text_or_empty())).cast("bigint").alias("size"),
    )
    units = checkpoint(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.sum("size").alias("words"))
    )
    targets = _compute_source_targets(units, weight, share, max_copies)
    rate = F.when(
        F.col("size") > 0,
        F.least(F.col("target") / F.col("source_size"), F.lit(max_copies)),
    ).otherwise(0)
    unit_rates = join_lookup(
        units, targets, "source", null_safe=True, weight="n_units"
    ).withColumn("rate", rate)

    rounded_up = _pivotal_sample(
        unit_rates, targets.totals["most_units"] or 0, seed, fan_in
    ).withColumn("extra", F.lit(1))
    copies = (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("int")
    return unit_rates.join(rounded_up, _ROW_KEY, "left").select(
        *_ROW_KEY, "size", "source_size", "target", copies.alias("copies")
    )


def _compute_source_targets(
    units: DataFrame, weight: Column, share: float, max_copies: int
) -> Snapshot:
    """Compute ``source_size``, ``n_units`` and ``target`` for each source.

    Targets are allocated by water-filling: each is the minimum of the source's cap and its weight times a common
    level. Sources reach their caps in order of cap / weight. Each possible number of capped sources implies a level,
    and the correct level is the maximum of these.
    """
    source_sizes = units.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("n_units")
    )
    ranked = with_row_index(snapshot(source_sizes), nulls_last("source"), "source_rank")
    weight_and_cap = {
        "weight": F.greatest(weight.cast("double"), F.lit(0.0)),
        "cap": F.col("source_size") * max_copies,
    }
    sources = snapshot(ranked.withColumns(weight_and_cap), words=F.sum("source_size"))

    weighted = sources.where(F.col("weight") > 0)
    sort_keys = [-F.try_divide("cap", "weight"), "source_rank"]
    uncapped_totals = with_running_sums(
        weighted, sort_keys, {"open_weight": "weight", "open_caps": "cap"}
    )
    capped_words = weighted.frame.agg(F.sum("cap")).scalar() - F.col("open_caps")
    remaining_words = share * (sources.totals["words"] or 0) - capped_words
    level = (
        uncapped_totals.withColumn("level", remaining_words / F.col("open_weight"))
        .agg(F.max("level"))
        .first()[0]
        or 0.0
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * level).alias(
        "target"
    )
    return snapshot(
        sources.frame.select("source", "source_size", "n_units", target),
        most_units=F.max("n_units"),
    )


def _pivotal_sample(
    unit_rates: DataFrame, max_source_units: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the keys of the documents whose fractional copy count is rounded up."""
    fraction = F.col("rate") - F.floor("rate")
    sample_hash = F.xxhash64(*_ROW_KEY, F.lit(seed))
    residuals = unit_rates.where(fraction > 0).select(
        "source",
        F.pmod(sample_hash, F.ceil(F.col("n_units") / fan_in)).alias("branch"),
        F.struct(
            sample_hash.alias("draw"),
            *_ROW_KEY,
            "words",
            (fraction * F.col("words")).alias("mass")
        ).alias("residual"),
    )
    rounded_up, level = [], 0
    while level == 0 or fan_in**level < max_source_units:
        level += 1
        groups = residuals.groupBy("source", "branch").agg(
            F.sort_array(F.collect_list("residual")).alias("members")
        )
        group_states = groups.select(
            "source", "branch", _pivotal_reduce(F.col("members"), level).alias("fold")
        )
        reduced = checkpoint(group_states).select("source", "branch", "fold.*")
        rounded_up.append(reduced.select(F.explode("whole").alias("unit")))
        residuals = reduced.select(
            "source", F.floor(F.col("branch") / fan_in).alias("branch"), "residual"
        )
    rounded_up.append(
        residuals.where(2 * F.col("residual.mass") >= F.col("residual.words")).select(
            "residual"
        )
    )
    return reduce(DataFrame.union, rounded_up).select(
        "unit.doc_id", "unit.content_hash"
    )


def _pivotal_reduce(members: Column, level: int) -> Column:
    """Apply sequential pivotal rounding to a group, returning its rounded-up units (``whole``) and one ``residual``."""

    def round_pair(state: Column, incoming: Column) -> Column:
        current = state["residual"]
        total_mass = current["mass"] + incoming["mass"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            recipient_rounded_up = _pivotal_state(
                donor.withField("mass", total_mass - recipient["words"]),
                F.array_append(state["whole"], recipient),
            )
            donor_rounded_down = _pivotal_state(
                recipient.withField("mass", total_mass), state["whole"]
            )
            return F.when(
                total_mass >= recipient["words"], recipient_rounded_up
            ).otherwise(donor_rounded_down)

        # The current residual gets its maximum or minimum feasible mass, with probabilities that preserve its expectation.
        max_mass = F.least(total_mass, current["words"])
        min_mass = F.greatest(total_mass - incoming["words"], F.lit(0))
        uniform = (
            F.shiftrightunsigned(F.xxhash64(incoming["draw"], F.lit(level)), 11) / 2**53
        )
        current_is_recipient = (
            uniform * (max_mass - min_mass) < current["mass"] - min_mass
        )
        return F.when(current_is_recipient, transfer_mass(current, incoming)).otherwise(
            transfer_mass(incoming, current)
        )

    def reduce_group(group: Column) -> Column:
        return F.aggregate(
            F.slice(group, 2, F.size(group)),
            _pivotal_state(group[0], F.slice(group, 1, 0)),
            round_pair,
        )

    return evaluate_once(members, reduce_group)


def _pivotal_state(residual: Column, rounded_up: Column) -> Column:
    return F.struct(residual.alias("residual"), rounded_up.alias("whole"))
