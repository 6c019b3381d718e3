"""Checks of the store's declared constraints on reports and users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rule(df: DataFrame, table: str, cond: Column, rule: str) -> DataFrame:
    return df.filter(cond).select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(rule).alias("rule")
    )


def _row_rules(df: DataFrame, table: str, rules: list[tuple[Column, str]]) -> DataFrame:
    """Row-level rules in one pass: each row's broken rules as an array, exploded.

    A NULL condition (a NULL value) breaks no rule.
    """
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in rules]),
        lambda x: x.isNotNull(),
    )
    return df.select(F.col("id").alias("row_id"), broken.alias("_b")).filter(F.size("_b") > 0).select(
        F.lit(table).alias("table_name"), "row_id", F.explode("_b").alias("rule")
    )


def _duplicated(df: DataFrame, table: str, column: str, rule: str) -> DataFrame:
    """Every row whose non-NULL ``column`` value occurs in more than one row.

    Values are counted with a grouped aggregate (partial counts per task),
    then matched back with a semi join, rather than with a window that
    would hold all rows of one value in a single task.
    """
    dup_values = (
        df.filter(F.col(column).isNotNull()).groupBy(column).count().filter(F.col("count") > 1).select(column)
    )
    return _rule(df.join(dup_values, column, "left_semi"), table, F.lit(True), rule)


def _duplicate_ids(df: DataFrame, table: str) -> DataFrame:
    ids = df.filter(F.col("id").isNotNull()).groupBy("id").count().filter(F.col("count") > 1)
    return ids.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit("unique:id").alias("rule"))


def report_violations(reports: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of reports breaking NOT NULL, length, range and reporter-reference rules."""
    t = "reports"
    rules = [(F.col(c).isNull(), f"not_null:{c}") for c in ("id", "user_id", "category", "lat", "lng", "created_at")]
    rules += [
        (F.char_length("category") > 50, "length:category"),
        (F.char_length("status") > 20, "length:status"),
        (~F.col("severity").between(1, 5), "range:severity"),
    ]
    parts = [_row_rules(reports, t, rules), _duplicate_ids(reports, t)]
    known = users.select(F.col("id").alias("user_id")).filter(F.col("user_id").isNotNull())
    orphans = reports.filter(F.col("user_id").isNotNull()).join(known, "user_id", "left_anti")
    parts.append(_rule(orphans, t, F.lit(True), "foreign_key:user_id"))
    return reduce(DataFrame.unionByName, parts)


def user_violations(users: DataFrame) -> DataFrame:
    """Rows of users breaking NOT NULL, length and uniqueness rules."""
    t = "users"
    rules = [(F.col(c).isNull(), f"not_null:{c}") for c in ("id", "phone", "name")]
    rules += [
        (F.char_length("phone") > 20, "length:phone"),
        (F.char_length("email") > 255, "length:email"),
        (F.char_length("name") > 255, "length:name"),
    ]
    parts = [
        _row_rules(users, t, rules),
        _duplicated(users, t, "phone", "unique:phone"),
        _duplicated(users, t, "email", "unique:email"),
        _duplicate_ids(users, t),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_constraints(reports: DataFrame, users: DataFrame) -> DataFrame:
    """One row per (table_name, row_id, rule) violated in either table."""
    return report_violations(reports, users).unionByName(user_violations(users)).distinct()
