"""JSON path mappings: the file that tells the log load which field fills which column.

A mapping lists one JSON path per staging column, in column order (``position`` 1 to n).
Paths may be written ``$['name']``, ``$["name"]`` or ``$.name`` and may go deeper with
further names or ``[index]`` steps. Field names match case-sensitively.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STEP = re.compile(
    r"""\[\s*'((?:[^'\\]|\\.)*)'\s*\]"""  # ['name']
    r"""|\[\s*"((?:[^"\\]|\\.)*)"\s*\]"""  # ["name"]
    r"""|\[\s*(\d+)\s*\]"""  # [index]
    r"""|\.([^.\[\]]+)"""  # .name
)


class PathMappingError(ValueError):
    """The mapping does not give exactly one usable path per staging column."""


def parse_json_path(path: str) -> list[str | int]:
    """Split a JSON path into field names and array indexes.

    >>> parse_json_path("$['a'].b[1]")
    ['a', 'b', 1]
    """
    text = path.strip()
    if not text.startswith("$"):
        raise PathMappingError(f"JSON path must start with '$': {path!r}")
    steps: list[str | int] = []
    pos = 1
    while pos < len(text):
        match = _STEP.match(text, pos)
        if not match:
            raise PathMappingError(f"cannot parse JSON path {path!r} at offset {pos}")
        single, double, index, dotted = match.groups()
        if index is not None:
            steps.append(int(index))
        else:
            name = next(g for g in (single, double, dotted) if g is not None)
            steps.append(re.sub(r"\\(.)", r"\1", name))
        pos = match.end()
    if not steps or not isinstance(steps[0], str):
        raise PathMappingError(f"JSON path must start with a field name: {path!r}")
    return steps


def resolve_path(df: DataFrame, path: str) -> tuple[Column, T.DataType]:
    """The column a path names in a decoded record frame, and its type.

    A field that does not exist (names compare case-sensitively) gives NULL, as a missing
    JSON key does. An index past the end of an array gives NULL as well.
    """
    steps = parse_json_path(path)
    dtype: T.DataType = df.schema
    column: Column | None = None
    for step in steps:
        if isinstance(dtype, T.StructType) and isinstance(step, str):
            names = [f.name for f in dtype.fields]
            if step not in names:
                return F.lit(None).cast("string"), T.StringType()
            dtype = dtype[step].dataType
            column = F.col(f"`{step}`") if column is None else column.getField(step)
        elif isinstance(dtype, T.ArrayType) and isinstance(step, int):
            column = F.try_element_at(column, F.lit(step + 1))
            dtype = dtype.elementType
        elif isinstance(dtype, T.MapType) and isinstance(step, str):
            column = F.try_element_at(column, F.lit(step))
            dtype = dtype.valueType
        else:
            return F.lit(None).cast("string"), T.StringType()
    assert column is not None
    return column, dtype


def read_mapping_file(spark: SparkSession, path: str) -> DataFrame:
    """The mapping (``position``, ``path``) of a JSON file whose ``jsonpaths`` lists one path per column."""
    content = spark.read.schema("jsonpaths array<string>").json(path, multiLine=True, mode="FAILFAST")
    return content.select(F.posexplode("jsonpaths").alias("position", "path")).withColumn("position", F.col("position") + 1)


def mapping_in(content: DataFrame, column: str) -> DataFrame:
    """The mapping (``position``, ``path``) of JSON text whose ``jsonpaths`` lists one path per column."""
    paths = F.from_json(column, "jsonpaths array<string>", {"mode": "FAILFAST"})["jsonpaths"]
    return content.select(F.posexplode(paths).alias("position", "path")).withColumn("position", F.col("position") + 1)


def read_path_mapping(mapping: DataFrame, n_columns: int) -> list[str]:
    """The paths of a mapping frame (``position``, ``path``) in position order.

    Fails before any data is read unless positions 1 to ``n_columns`` each hold exactly one
    non-null path and no other position is present.
    """
    rows = mapping.select(F.col("position").cast("int"), "path").limit(n_columns + 1).collect()
    by_position = {row.position: row.path for row in rows if row.path is not None}
    if len(rows) != n_columns or set(by_position) != set(range(1, n_columns + 1)):
        raise PathMappingError(f"the path mapping must have one path for each of {n_columns} columns, not {rows}")
    paths = [by_position[i] for i in range(1, n_columns + 1)]
    for path in paths:
        parse_json_path(path)
    return paths


def path_mapping_report(spark: SparkSession, mapping: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check a mapping against the staging columns, one row per column position.

    ``ok`` holds when exactly one mapping row has the position and its path is
    ``$['<column>']`` for that column's name (case-sensitive), and the mapping has no
    position outside 1 to n.
    """
    expected = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(columns)],
        "position int, staging_column string",
    )
    per_position = mapping.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("n_paths"), F.min("path").alias("path")
    )
    has_extra = (
        mapping.where(~F.col("position").between(1, len(columns)) | F.col("position").isNull())
        .limit(1)
        .count()
        > 0
    )
    wanted = F.concat(F.lit("$['"), F.col("staging_column"), F.lit("']"))
    return (
        expected.join(per_position, "position", "left")
        .select(
            "position",
            "staging_column",
            "path",
            (
                F.coalesce(F.col("n_paths") == 1, F.lit(False))
                & F.coalesce(F.col("path") == wanted, F.lit(False))
                & F.lit(not has_extra)
            ).alias("ok"),
        )
        .orderBy("position")
    )
