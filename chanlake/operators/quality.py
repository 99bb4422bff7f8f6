"""Data-quality checks on the star schema.

Each check returns its violating rows (no rows means it passes); the
report runs all fifteen warehouse checks and returns one row per check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIQUE, NOT_NULL, RELATIONSHIP = "unique", "not_null", "relationship"
NON_NEGATIVE, NOT_FUTURE = "views_non_negative", "not_future"


def _as_of_start(as_of) -> F.Column:
    """Midnight UTC at the start of ``as_of`` (the session time zone is UTC)."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of).cast("timestamp")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring more than once, with their number of rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null key has no parent row."""
    keys = parent.select(F.col(key).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_non_negative(df: DataFrame, column: str = "view_count") -> DataFrame:
    """Rows with a negative value; zero and null pass."""
    return df.where(F.col(column) < 0)


def check_not_future(df: DataFrame, as_of, column: str = "message_date") -> DataFrame:
    """Rows later than the start of ``as_of``, so posts on that day after midnight fail."""
    return df.where(F.col(column) > _as_of_start(as_of))


def _count_row(table: str, column: str, check: str, failures: DataFrame) -> DataFrame:
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"), "failures"
    )


def _table_counts(df: DataFrame, table: str, checks: list[tuple[str, str, F.Column]]) -> DataFrame:
    """Several row-level checks of one table in a single scan."""
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    stack = ", ".join(f"'{col}', '{chk}', c{i}" for i, (col, chk, _) in enumerate(checks))
    return agg.selectExpr(f"stack({len(checks)}, {stack}) AS (column_name, check_name, failures)").select(
        F.lit(table).alias("table_name"), "column_name", "check_name", "failures"
    )


def quality_report(
    stg: DataFrame,
    channels: DataFrame,
    dates: DataFrame,
    fct: DataFrame,
    fct_images: DataFrame,
    as_of,
) -> DataFrame:
    """All fifteen warehouse checks: (table, column, check, failures, passed)."""
    start = _as_of_start(as_of)
    parts = [
        _count_row("stg_messages", "message_id", UNIQUE, check_unique(stg, "message_id")),
        _table_counts(
            stg,
            "stg_messages",
            [
                ("message_id", NOT_NULL, F.col("message_id").isNull()),
                ("view_count", NON_NEGATIVE, F.col("view_count") < 0),
                ("message_date", NOT_FUTURE, F.col("message_date") > start),
            ],
        ),
        _count_row("dim_channels", "channel_key", UNIQUE, check_unique(channels, "channel_key")),
        _table_counts(
            channels,
            "dim_channels",
            [
                ("channel_key", NOT_NULL, F.col("channel_key").isNull()),
                ("channel_name", NOT_NULL, F.col("channel_name").isNull()),
            ],
        ),
        _count_row("dim_dates", "date_key", UNIQUE, check_unique(dates, "date_key")),
        _table_counts(dates, "dim_dates", [("date_key", NOT_NULL, F.col("date_key").isNull())]),
        _count_row("fct_messages", "message_id", UNIQUE, check_unique(fct, "message_id")),
        _table_counts(
            fct,
            "fct_messages",
            [
                ("message_id", NOT_NULL, F.col("message_id").isNull()),
                ("channel_key", NOT_NULL, F.col("channel_key").isNull()),
            ],
        ),
        _count_row(
            "fct_messages", "channel_key", RELATIONSHIP, check_relationship(fct, "channel_key", channels, "channel_key")
        ),
        _table_counts(fct_images, "fct_image_detections", [("message_id", NOT_NULL, F.col("message_id").isNull())]),
        _count_row("fct_image_detections", "message_id", UNIQUE, check_unique(fct_images, "message_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", "check_name", F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
