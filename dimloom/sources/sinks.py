"""Writing warehouse tables.

Parquet tables cannot be updated in place, so every load writes complete new
table versions into a fresh folder and the previous version stays readable
until the new one is fully written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``, in whatever store it names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def write_version(tables: dict[str, DataFrame], version_dir: str) -> dict[str, DataFrame]:
    """Write a set of tables as one warehouse version and read them back."""
    return {name: write_table(df, f"{version_dir}/{name}") for name, df in tables.items()}


def read_version(spark: SparkSession, version_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{version_dir}/{n}") for n in names}
