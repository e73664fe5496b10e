"""Bounded-memory summaries: frequent items by the Misra-Gries algorithm.

Each task keeps at most ``capacity`` counters for the values it sees; when more are needed,
the (capacity + 1)-th largest count is subtracted from all counters and those left at zero
or below are dropped. A counter then undercounts its value by at most n / (capacity + 1)
for a task that saw n rows, never overcounts, and every value occurring more often than
that keeps a counter. Summaries of different tasks add up with the same guarantee over
all rows (Agarwal et al., "Mergeable summaries", 2012), so tasks summarise their partition
and only the summaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.session import checkpoint_root


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def frequent_items(df: DataFrame, column: str, capacity: int) -> tuple[DataFrame, int]:
    """A mergeable Misra-Gries summary of ``column``: ``(value, count_lower_bound)`` rows and n.

    n is the number of rows summarised. The true count of a value lies between its lower
    bound and the bound plus ``n / (capacity + 1)``; values absent from the summary occur at
    most that often. The input is read once: the per-task summaries are checkpointed to the
    session's checkpoint folder, and n is read from them.
    """
    checkpoint_root(df.sparkSession)
    schema = T.StructType(
        [
            T.StructField("value", df.schema[column].dataType),
            T.StructField("count", T.LongType()),
            T.StructField("is_total", T.BooleanType()),
        ]
    )

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            values = pdf[column].dropna()
            total += len(pdf)
            counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
            counts = _reduce(counts, capacity)
        out = pd.DataFrame({"value": counts.index, "count": counts.values, "is_total": False})
        yield pd.concat([out, pd.DataFrame({"value": [None], "count": [total], "is_total": [True]})])

    summaries = df.select(column).mapInPandas(summarise, schema).checkpoint(eager=True)
    total = summaries.where(F.col("is_total")).agg(F.sum("count")).first()[0] or 0
    items = (
        summaries.where(~F.col("is_total"))
        .groupBy("value")
        .agg(F.sum("count").alias("count_lower_bound"))
    )
    return items, int(total)
