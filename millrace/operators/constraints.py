"""Check tables against the rules that a database would enforce, and list every breach.

The tables come stacked as tuples: ``line_id``, ``table_name`` and the text ``field_values``. That is how
a dump is read, and it lets one pass and one shuffle check any number of tables and rules.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_lookup
from millrace.operators.materialize import checkpoint

_KEY_USAGE_TYPE = "struct<key: string, holds: boolean, rule_name: string>"


@dataclass(frozen=True)
class NotNull:
    """No value is null, except in the columns listed in ``optional``."""

    name: str = "not_null"
    optional: tuple[str, ...] = ()


@dataclass(frozen=True)
class OneOf:
    """A column holds one of the listed values, or null."""

    name: str
    column: str
    values: tuple[str, ...]


@dataclass(frozen=True)
class Unique:
    """No earlier tuple has the same values in these columns. A key with a null in it passes."""

    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """Some tuple of ``parent`` has these values, by default in columns of the same names. A null passes."""

    name: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...] | None = None

    @property
    def target(self) -> tuple[str, tuple[str, ...]]:
        """The table and columns pointed at."""
        return self.parent, self.parent_columns or self.columns


Rule = NotNull | OneOf | Unique | ForeignKey


@dataclass(frozen=True)
class Table:
    """A table's name, its columns with their SQL types, and its rules."""

    name: str
    columns: dict[str, str]
    rules: tuple[Rule, ...] = ()

    def holds_tuple(self) -> Column:
        """Whether a tuple belongs to this table and has a value for each of its columns."""
        return (F.col("table_name") == self.name) & (
            F.array_size("field_values") == len(self.columns)
        )

    def field(self, column: str) -> Column:
        """A tuple's text for one of this table's columns."""
        return F.get("field_values", list(self.columns).index(column))

    def tuples_of(self, df: DataFrame, row_id: str) -> DataFrame:
        """Stack a typed table as tuples, so that it can be checked."""
        values = F.array(*[F.col(column).cast("string") for column in self.columns])
        return df.select(
            F.col(row_id).alias("line_id"),
            F.lit(self.name).alias("table_name"),
            values.alias("field_values"),
        )


def tables_from_json(text: str) -> list[Table]:
    """Read declarations such as the following. A rule's other keys are the fields of the class that it names.

    ``{"city": {"columns": {"id": "int"}, "rules": [{"rule": "Unique", "name": "key", "columns": ["id"]}]}}``
    """
    kinds = {kind.__name__: kind for kind in get_args(Rule)}

    def to_rule(rule: str, **fields: object) -> Rule:
        return kinds[rule](
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in fields.items()
            }
        )

    return [
        Table(
            name,
            declared["columns"],
            tuple(to_rule(**rule) for rule in declared.get("rules", ())),
        )
        for name, declared in json.loads(text).items()
    ]


def find_violations(tuples: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """One row per tuple and broken rule: ``line_id``, ``rule_name`` and ``table_name``.

    Tuples of other tables or of the wrong length are skipped. A tuple that breaks a rule still counts
    as existing for the other tuples.
    """
    fits = F.coalesce(
        *[F.when(table.holds_tuple(), True) for table in tables], F.lit(False)
    )
    known = checkpoint(
        tuples.where(fits).select("line_id", "table_name", "field_values")
    )
    return _value_violations(known, tables).union(_key_violations(known, tables))


def _lookup_by_table(lists: dict[str, list[Column]], element_type: str) -> Column:
    """The list declared for a tuple's table."""
    cases = [
        F.when(F.col("table_name") == name, F.array(*items))
        for name, items in lists.items()
        if items
    ]
    return F.coalesce(*cases, F.array().cast(f"array<{element_type}>"))


def _value_violations(tuples: DataFrame, tables: Sequence[Table]) -> DataFrame:
    def breaches(table: Table) -> Iterator[Column]:
        for rule in table.rules:
            if isinstance(rule, NotNull):
                nulls = [
                    table.field(name).isNull()
                    for name in table.columns
                    if name not in rule.optional
                ]
                yield F.when(
                    F.array_contains(F.array(F.lit(False), *nulls), True), rule.name
                )
            elif isinstance(rule, OneOf):
                yield F.when(~table.field(rule.column).isin(*rule.values), rule.name)

    broken = _lookup_by_table(
        {table.name: list(breaches(table)) for table in tables}, "string"
    )
    return tuples.select(
        "line_id", F.explode(broken).alias("rule_name"), "table_name"
    ).dropna()


def _key_violations(tuples: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Unique and foreign key rules, checked together.

    A tuple holds the keys of its own table and needs those of its parents. Only a key that is not held
    exactly once can break a rule, and such keys are usually few enough to be broadcast.
    """
    rules = [(table, rule) for table in tables for rule in table.rules]
    unique = {
        (table.name, rule.columns): rule.name
        for table, rule in rules
        if isinstance(rule, Unique)
    }
    foreign = [(table, rule) for table, rule in rules if isinstance(rule, ForeignKey)]
    targets = list(dict.fromkeys([*unique, *[rule.target for _, rule in foreign]]))

    def use(
        table: Table,
        columns: Sequence[str],
        target: tuple,
        holds: bool,
        rule_name: str | None,
    ) -> Column:
        # Each value follows its length, so different keys never read alike. A null makes the key null.
        values = [table.field(name) for name in columns]
        parts = [
            part
            for value in values
            for part in (F.lit(" "), F.length(value).cast("string"), F.lit(":"), value)
        ]
        key = F.concat(F.lit(str(targets.index(target))), *parts)
        return F.struct(key, F.lit(holds), F.lit(rule_name)).cast(_KEY_USAGE_TYPE)

    by_name = {table.name: table for table in tables}
    declared = {name: [] for name in by_name}
    for target in targets:
        name, columns = target
        declared[name].append(
            use(by_name[name], columns, target, True, unique.get(target))
        )
    for table, rule in foreign:
        declared[table.name].append(
            use(table, rule.columns, rule.target, False, rule.name)
        )

    listed = _lookup_by_table(declared, _KEY_USAGE_TYPE)
    uses = tuples.select("line_id", "table_name", F.inline(listed)).where(
        F.col("key").isNotNull()
    )
    suspects = (
        uses.groupBy("key")
        .agg(
            F.count_if("holds").alias("holders"),
            F.min(F.when(F.col("holds"), F.col("line_id"))).alias("first"),
        )
        .where(F.col("holders") != 1)
    )
    breaks_rule = F.when(F.col("holds"), F.col("line_id") > F.col("first")).otherwise(
        F.col("holders") == 0
    )
    checked = join_lookup(uses.where(F.col("rule_name").isNotNull()), suspects, "key")
    return checked.where(breaks_rule).select("line_id", "rule_name", "table_name")
