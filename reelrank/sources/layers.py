"""Layer tables: Parquet datasets under a caller-given root, fully overwritten.

Writing a layer and reading it back also cuts the lineage of a long plan:
later jobs start from a scan with file statistics, column pruning and
filter pushdown instead of re-deriving the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def layer_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def write_layer(df: DataFrame, root: str, name: str, partition_by: Sequence[str] | None = None) -> str:
    """Overwrite ``<root>/<name>.parquet`` with the DataFrame (Snappy Parquet)."""
    path = layer_path(root, name)
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_layer(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, name))


def materialize(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a DataFrame as a layer and return the scan of what was written."""
    write_layer(df, root, name)
    return read_layer(df.sparkSession, root, name)
