"""Relational helpers with semantics beyond a plain Spark join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_text(c):
    """The form two names compare equal in: lower case, trailing blanks removed; accents kept."""
    return F.lower(F.regexp_replace(c, r" +$", ""))


def join_case_insensitive(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
                          how: str = "inner") -> DataFrame:
    """Join on strings equal up to case and trailing blanks (accents still count)."""
    return left.join(right, fold_text(left[left_col]) == fold_text(right[right_col]), how)


def resolve_as_of(df: DataFrame, row_key: list[str], key: str, ts: str, dim: DataFrame, dim_key: str,
                  surrogate: str, out: str, unknown: int = -1) -> DataFrame:
    """Add ``out``: the surrogate key of the ``dim`` version valid at ``ts``.

    A version is valid on ``[valid_from, valid_to)``, an open ``valid_to``
    being unbounded.  When ``ts`` precedes every version of the member (the
    member landed after the event), its earliest version is used; a member
    with no version at all gets ``unknown``.  ``row_key`` identifies rows of
    ``df``.  A member's versions are few (at most one per landing), so the
    join on the member fans out by that bound only, and the choice is a
    grouped ``max_by`` that aggregates partially before its shuffle.
    """
    versions = dim.select(F.col(dim_key).alias("_rk"), F.col("valid_from").alias("_vf"),
                          F.col("valid_to").alias("_vt"), F.col(surrogate).alias("_sk"))
    joined = df.join(versions, df[key] == versions["_rk"], "left")
    valid = (F.col("_vf") <= F.col(ts)) & (F.col("_vt").isNull() | (F.col(ts) < F.col("_vt")))
    # Prefer the valid version, then the earliest one.
    rank = F.struct(valid.cast("int"), -F.unix_micros(F.col("_vf").cast("timestamp")))
    chosen = joined.groupBy(*row_key).agg(F.max_by("_sk", rank).alias(out))
    return df.join(chosen, row_key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(unknown)).cast("long"))
