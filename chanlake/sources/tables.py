"""Reading and writing warehouse tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a table stored as ``<root>/<name>.parquet``.

    Only the columns and filters a query uses reach the Parquet reader, so a
    scan here costs what the query needs, not the whole table.
    """
    return spark.read.parquet(table_path(root, name))


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` at ``path``, in place of what is there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str, *, skip_empty: bool = True) -> bool:
    """Replace the table at ``path`` with ``df``.

    With ``skip_empty`` an empty input leaves the old table in place, the way
    a load with nothing to load must not wipe the warehouse. Returns whether
    it wrote. The emptiness test reads at most one row.
    """
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a model as a temporary view or as a table at ``path``.

    Views stay lazy (staging); tables are written even when empty (marts),
    then read back so later steps start from the stored copy.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or not path:
        raise ValueError("a table needs kind='table' and a path")
    df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored
