"""Data checks returned as report DataFrames.

Each check aggregates before it joins or shuffles: foreign keys are checked
per distinct value, uniqueness per (key, landing) after exact copies
collapse, so a hot key or a large group of copies costs one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unresolved_references(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
                          name: str) -> DataFrame:
    """Rows and distinct values of ``child.column`` with no ``parent`` row (NULLs skipped)."""
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("long").alias("_v")) \
        .agg(F.count(F.lit(1)).alias("_rows"))
    keys = parent.select(F.col(parent_key).cast("long").alias("_v")).distinct()
    bad = values.join(keys, "_v", "left_anti")
    return bad.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("bad_rows"),
                   F.count(F.lit(1)).cast("long").alias("bad_values")) \
        .select(F.lit(name).alias("reference"), "bad_rows", "bad_values")


def rule_violations(df: DataFrame, table: str, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One row per (column, rule) with the count of rows where ``violation`` holds."""
    counts = df.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(f"_r{i}") for i, (_, _, v) in enumerate(rules)])
    stacked = ", ".join(f"'{c}', '{r}', _r{i}" for i, (c, r, _) in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) as (column_name, rule, bad_rows)") \
        .select(F.lit(table).alias("table_name"), "column_name", "rule", F.col("bad_rows").cast("long"))


def violating_rows(df: DataFrame, table: str, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """The rows that break any rule, with the names of the rules they break."""
    names = F.concat_ws(",", *[F.when(F.coalesce(v, F.lit(False)), F.lit(f"{c}:{r}")) for c, r, v in rules])
    return (df.withColumn("broken_rules", names).where(F.col("broken_rules") != "")
            .select(F.lit(table).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row"),
                    "broken_rules"))


def not_null(c: str) -> tuple[str, str, Column]:
    return (c, "not_null", F.col(c).isNull())


def max_length(c: str, n: int) -> tuple[str, str, Column]:
    return (c, "max_length", F.length(F.col(c)) > n)


def in_range(c: str, lo: int, hi: int) -> tuple[str, str, Column]:
    return (c, "range", (F.col(c) < lo) | (F.col(c) > hi))


def conflicting_keys(df: DataFrame, table: str, key: str, landing: str = "landed_at") -> DataFrame:
    """Keys delivered several times in one landing with differing content."""
    rows = df.where(F.col(key).isNotNull())
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(key, landing).agg(F.sum("_copies").alias("rows"),
                                               F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("distinct_rows") > 1).select(
        F.lit(table).alias("table_name"), landing, F.col(key).cast("long").alias("key_value"),
        F.col("rows").cast("long"), F.col("distinct_rows").cast("long"))


def readiness(tables: Mapping[str, DataFrame], landing: str = "landed_at") -> DataFrame:
    """Per landing, which required tables hold rows; ready when all do."""
    flags = list(tables)
    parts = None
    for name, df in tables.items():
        part = df.select(landing).distinct().select(
            landing, *[F.lit(n == name).alias(f"has_{n}") for n in flags])
        parts = part if parts is None else parts.unionByName(part)
    agg = parts.groupBy(landing).agg(*[F.bool_or(f"has_{n}").alias(f"has_{n}") for n in flags])
    ready = F.lit(True)
    missing = F.lit(0)
    for n in flags:
        ready = ready & F.col(f"has_{n}")
        missing = missing + F.when(F.col(f"has_{n}"), 0).otherwise(1)
    return agg.withColumn("ready", ready).withColumn("missing", missing.cast("int"))
