"""Constraint checks that a Parquet table does not enforce by itself.

Spark accepts ``NOT NULL``, primary and foreign keys on Parquet tables only as comments, so
these reports state what is violated. Each is one aggregation (or one anti-join against a
deduplicated key list) and returns a small DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.functions.dates import timestamp_text


def as_text(df: DataFrame, column: str) -> Column:
    """A key value as text; timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return timestamp_text(column)
    return F.col(column).cast("string")


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per listed column: ``table_name``, ``column_name``, ``null_count``."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(
        f"'{table}' AS table_name", f"stack({len(columns)}, {pairs}) AS (column_name, null_count)"
    )


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by more than one row, plus one row counting NULL keys if any."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1)).select(
        F.lit(table).alias("table_name"),
        F.when(F.col(key).isNotNull(), as_text(counts, key)).alias("key_value"),
        "rows",
    )


def foreign_key_orphans(
    fact: DataFrame,
    foreign_keys: Mapping[str, tuple[str, str]],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Fact key values with no row in the referenced table, with how many fact rows hold each.

    Fact rows are counted per key value first, so the anti-join compares distinct values.
    """
    reports = []
    for column, (dim_name, dim_key) in foreign_keys.items():
        counts = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("fact_rows"))
        keys = tables[dim_name].select(F.col(dim_key).alias(column)).where(F.col(column).isNotNull()).distinct()
        missing = counts.join(keys, column, "left_anti")
        reports.append(
            missing.select(
                F.lit(column).alias("fk_column"), as_text(missing, column).alias("missing_value"), "fact_rows"
            )
        )
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
