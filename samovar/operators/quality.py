"""Integrity rules checked in bulk.

A database checks each row as it is written.  Here a rule is checked over a
whole table at once and returns its violations as rows
``(table_name, rule, row_id)``; a load then quarantines those rows instead
of failing half-way.  All row-level rules of one table are evaluated in a
single projection, so each table is scanned once for them.

Null handling follows SQL constraints: a null passes every rule except
``not_null``, a key containing a null is never a duplicate, and a null
reference never dangles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ("table_name", "rule", "row_id")


def _violations(df: DataFrame, table: str, rule: Column | str, row_id: str = "id") -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(F.lit(table).alias("table_name"), rule_col.alias("rule"), F.col(row_id).alias("row_id"))


def row_rule_violations(
    df: DataFrame, table: str, checks: Sequence[tuple[str, Column]], row_id: str = "id"
) -> DataFrame:
    """Violations of row-level rules, all evaluated in one pass.

    ``checks`` holds (rule name, predicate that is true when the row breaks
    the rule).  A predicate that evaluates to null counts as passing.  A row
    that breaks one rule in several columns yields one violation.
    """
    if not checks:
        return _violations(df.limit(0), table, "none", row_id)
    flags = F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(rule)) for rule, pred in checks])
    broken = df.select(F.col(row_id).alias("_row"), F.explode(F.array_distinct(F.array_compact(flags))).alias("_rule"))
    return broken.select(F.lit(table).alias("table_name"), F.col("_rule").alias("rule"), F.col("_row").alias("row_id"))


def not_null(cols: Iterable[str]) -> Column:
    """True when any of ``cols`` is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def positive(col: str) -> Column:
    """True when a non-null value is not above zero."""
    return ~(F.col(col) > 0)


def pattern(col: str, regex: str) -> Column:
    """True when a non-null value does not fully match ``regex``."""
    return ~F.col(col).rlike(regex)


def domain(col: str, values: Sequence[str]) -> Column:
    """True when a non-null value lies outside ``values``."""
    return ~F.col(col).isin(*values)


def width(cols_limits: dict[str, int]) -> Column:
    """True when any string is longer (in characters) than its limit."""
    return reduce(lambda a, b: a | b, [F.length(F.col(c)) > n for c, n in cols_limits.items()])


def overflow(cols_types: dict[str, str]) -> Column:
    """True when any value doesn't fit its column's type, such as a number with too many digits."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() & F.col(c).try_cast(kind).isNull() for c, kind in cols_types.items()])


def primary_key_violations(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Rows whose key is null or shared with another row."""
    return _violations(df.where(F.col(key).isNull()), table, "primary_key", key).unionByName(
        unique_violations(df, table, [key], key).withColumn("rule", F.lit("primary_key"))
    )


def unique_violations(df: DataFrame, table: str, cols: Sequence[str], row_id: str = "id") -> DataFrame:
    """Every row whose non-null key ``cols`` is shared with another row.

    Keys are counted with a partial aggregation before the shuffle, so a
    key repeated across a third of the table is still one small row per
    map task; only the repeated keys are joined back.
    """
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    repeated = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*cols)
    return _violations(keyed.join(repeated, list(cols), "left_semi"), table, "unique", row_id)


def dangling(child: DataFrame, col: str, parent: DataFrame, parent_key: str = "id") -> DataFrame:
    """Rows of ``child`` whose non-null ``col`` matches no ``parent_key`` of ``parent``."""
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def foreign_key_violations(
    child: DataFrame, table: str, col: str, parent: DataFrame, parent_key: str = "id",
    rule: str = "foreign_key", row_id: str = "id",
) -> DataFrame:
    """Violations for rows whose non-null ``col`` has no parent row."""
    return _violations(dangling(child, col, parent, parent_key), table, rule, row_id)


def union_all(frames: Sequence[DataFrame], fill: bool = False) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates.

    With ``fill`` columns may differ: a column that a frame lacks is null in its rows.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=fill), frames)


def accept_rule(df: DataFrame, broken: Column) -> tuple[bool, DataFrame]:
    """Check a new rule against existing rows.

    Returns (accepted, violating rows).  The rule may be added only when no
    existing row breaks it; the emptiness test stops at the first row.
    """
    violating = df.where(F.coalesce(broken, F.lit(False)))
    return violating.isEmpty(), violating
