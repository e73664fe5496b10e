"""Balanced contiguous shards from global prefix sums of sizes.

Every row's place in the whole table is its partition's offset plus its place there. Offsets come
from one total per partition, so no row is moved to find its place; equal targets then cut the
running total of bytes into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.text import staged


def sharded(docs: DataFrame, shards: int = 16, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 1 (NULL counts as empty). Shards are contiguous
    in the table's order and differ from the mean by less than one row's size at each end;
    ``slot`` is the row's place in its shard, from 0. Repeated rows are placed each on its own.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = staged(
        docs.select(
            *keep,
            (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "sizes",
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    # A row lies in the shard that holds its middle byte.
    middle = F.col("_bytes_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.expr("size div 2")
    placed = (
        rows.join(offsets, "_part")
        .withColumn("shard", (middle * shards / F.col("_total")).cast("int"))
        .withColumn("_place", F.col("_rows_before") + F.row_number().over(Window.partitionBy("_part").orderBy("_row")) - 1)
    )
    starts = placed.groupBy("shard").agg(F.min("_place").alias("_start"))
    return placed.join(F.broadcast(starts), "shard").select(
        *keep, "size", "text_crc32", "shard", (F.col("_place") - F.col("_start")).alias("slot")
    )
