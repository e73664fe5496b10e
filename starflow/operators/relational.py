"""Generic relational operators, independent of the song-play schema.

Each takes and returns DataFrames and names its columns through arguments.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _all_not_null(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def latest(df: DataFrame, key: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Rows that hold their key's greatest ``by`` values, compared in order; ties are kept.

    This is "keep the row if its value equals the key's maximum" written as ``rank() == 1``
    over a window, so the input is scanned once. NULL keys never qualify, and neither do
    NULL ordering values: a key whose greatest first value has only NULL second values
    yields nothing (there is no fallback to a smaller first value).

    The rank filter lets Spark keep only each map task's local leaders before the shuffle,
    so a key holding a large share of the rows sends a few rows, not all of them.
    """
    order = [F.desc_nulls_last(c) for c in by]
    window = Window.partitionBy(*key).orderBy(*order)
    ranked = df.where(_all_not_null(key)).withColumn("_rank", F.rank().over(window))
    return ranked.where((F.col("_rank") == 1) & _all_not_null(by)).drop("_rank")


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows equal in every (projected) column collapse to one; NULLs equal NULLs."""
    return (df.select(*columns) if columns else df).distinct()


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first by ``order``."""
    window = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(window)).where(F.col("_n") == 1).drop("_n")


def key_counts(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Every key value with the number of non-NULL occurrences, most first.

    A NULL key forms its own group and shows 0, because the key itself is counted.
    """
    return df.groupBy(key).agg(F.count(key).alias(alias)).orderBy(F.desc(alias), F.asc_nulls_last(key))


def ranked(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    max_rank: int | None = None,
    name: str = "rank",
    dense: bool = False,
) -> DataFrame:
    """Add a rank within each partition (ties share a rank); optionally keep rank <= k.

    With ``max_rank`` Spark applies the limit per map task before the shuffle, so only
    the local leaders of each group (with their ties) move.
    """
    window = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    out = df.withColumn(name, fn.over(window).cast("int"))
    if max_rank is not None:
        out = out.where(F.col(name) <= max_rank)
    return out


def in_range(df: DataFrame, column: str, start: datetime | str, end: datetime | str) -> DataFrame:
    """Rows with ``start <= column < end``, bounds read as zone-free timestamps."""
    lo = F.lit(str(start)).cast("timestamp_ntz")
    hi = F.lit(str(end)).cast("timestamp_ntz")
    return df.where((F.col(column) >= lo) & (F.col(column) < hi))


def with_row_ids(df: DataFrame, name: str, offset: int = 0) -> DataFrame:
    """Add a unique bigint id column, starting at ``offset``.

    Ids come from each row's partition and position, so numbering needs neither a shuffle
    nor a second pass; they are unique but not dense.
    """
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(offset).cast("bigint"))


def require_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Fail the job, naming table and column, if a listed column holds a NULL."""
    checked = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in columns:
            message = f"{table}.{field.name} must not be null"
            c = F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c).alias(field.name)
        checked.append(c)
    return df.select(*checked)


def running_count(
    counts: DataFrame, key: Sequence[str], order: str, bucket: Column, count: str = "count"
) -> DataFrame:
    """Running total of ``count`` per key in ``order``, computed in two levels.

    A single window over each key would put a key's whole history in one task, and one
    key (a shared account) may hold a large share of the rows. Instead the history is cut
    into ``bucket`` ranges (which must grow with ``order``): running totals are taken
    within each (key, bucket), the bucket totals get their own running sum per key (one row
    per bucket, so small), and the two are added. Rows must be distinct in (key, order).
    """
    with_bucket = counts.withColumn("_bucket", bucket)
    within = with_bucket.withColumn(
        "_within",
        F.sum(count).over(
            Window.partitionBy(*key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    totals = with_bucket.groupBy(*key, "_bucket").agg(F.sum(count).alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.sum("_total").over(
            Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_total")
    return (
        within.join(offsets, [*key, "_bucket"])
        .withColumn("running", F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_within"))
        .drop("_bucket", "_within", "_offset")
    )
