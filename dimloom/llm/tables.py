"""Tables written between the steps of a job, in the session's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from dimloom.session import new_output_dir, scratch_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    The copy survives lost executors, and Spark knows its true size when it
    chooses between broadcasting and shuffling it.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small table through the shared checkpoint folder."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def drawn(df: DataFrame, draw: Column, rows: int) -> DataFrame:
    """The ``rows`` rows with the smallest ``draw``, an integer; more where the last ones are equal.

    Only the draws are sorted; the rows stay where they are.
    """
    last = df.select(draw.alias("draw")).orderBy("draw").limit(rows).agg(F.max("draw")).first()[0]
    return df.filter(F.lit(False)) if last is None else df.filter(draw <= last)
