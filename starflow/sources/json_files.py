"""Reading JSON log and catalogue files into decoded record frames.

Files hold one JSON object per line (JSON Lines); a file holding a single pretty-printed
object is read with ``multi_line=True``. Every file under the folder is read, nested
folders included, and a malformed line fails the read (and so the load) naming no row
silently.

Fields are read as text and converted by the typed loads of :mod:`starflow.sources.ingest`.
Reading text keeps numbers as written (``1540919166796.0`` stays that), accepts quoted
numbers (``"39"``) and leaves the decision about bad values to one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.schema import STAGING_EVENTS, STAGING_SONGS
from starflow.sources.ingest import load_events, stage_songs
from starflow.sources.paths import parse_json_path, read_path_mapping

SOURCE_FILE = "source_file"


def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("mode", "FAILFAST")
        .option("multiLine", "true" if multi_line else "false")
    )


def read_json_fields(
    spark: SparkSession, path: str, fields: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Top-level ``fields`` of every JSON object under ``path``, as text, plus the file name.

    Field names match case-sensitively; a missing key gives NULL and unknown keys are
    ignored.
    """
    schema = T.StructType([T.StructField(name, T.StringType(), True) for name in dict.fromkeys(fields)])
    records = _reader(spark, multi_line).schema(schema).json(path)
    return records.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def read_json_paths(
    spark: SparkSession, path: str, paths: Sequence[str], multi_line: bool = False
) -> tuple[DataFrame, list[str]]:
    """Records holding the value of each JSON path, and the paths to use over them.

    When every path names a top-level field, the fields are read directly. Deeper paths
    are evaluated on each parsed line; a malformed line fails the job.
    """
    steps = [parse_json_path(p) for p in paths]
    if all(len(s) == 1 for s in steps):
        return read_json_fields(spark, path, [s[0] for s in steps], multi_line), list(paths)
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("wholetext", "true" if multi_line else "false")
        .text(path)
        .withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
    )
    records = json_line_values(lines.where(F.trim("value") != ""), "value", paths, F.col(SOURCE_FILE), keep=[SOURCE_FILE])
    return records, value_paths(len(paths))


def value_paths(n: int) -> list[str]:
    """The paths to use over the values of :func:`json_line_values`."""
    return [f"$['_path_{i}']" for i in range(n)]


def json_line_values(lines: DataFrame, line: str, paths: Sequence[str], where: Column, keep: Sequence[str] = ()) -> DataFrame:
    """The value at each JSON path of every line as text (``_path_0``, ``_path_1``, ...), and the columns ``keep``.

    Each line is parsed once. One that isn't a single JSON object fails the job, which names
    ``where``. How an object is spelled (order of fields, blanks, escapes, quoted numbers) makes no
    difference; names match case-sensitively, and missing or ``null`` fields give NULL.
    """
    # Within brackets, anything that follows the object makes the line invalid or a second element.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit("]")))
    single = F.ltrim(line).startswith("{") & parsed.isNotNull() & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    malformed = F.raise_error(F.concat(F.lit("malformed JSON in "), where))
    parsed = lines.select(F.when(F.coalesce(single, F.lit(False)), parsed).otherwise(malformed).alias("_parsed"), *keep)
    return parsed.select(*[F.try_variant_get("_parsed", _variant_path(p), "string").alias(f"_path_{i}") for i, p in enumerate(paths)], *keep)


def _variant_path(path: str) -> str:
    steps = [f"[{step}]" if isinstance(step, int) else f'["{step}"]' if "'" in step else f"['{step}']" for step in parse_json_path(path)]
    return "$[0]" + "".join(steps)


def load_log_json(spark: SparkSession, path: str, mapping: DataFrame | Sequence[str]) -> DataFrame:
    """The typed log load from JSON files, columns filled through a path mapping.

    The mapping (a ``position``/``path`` frame or a list of paths) is checked before any
    log file is read.
    """
    if isinstance(mapping, DataFrame):
        paths = read_path_mapping(mapping, len(STAGING_EVENTS.columns))
    else:
        paths = list(mapping)
        if len(paths) != len(STAGING_EVENTS.columns):
            raise ValueError(f"{len(paths)} paths for {len(STAGING_EVENTS.columns)} staging_events columns")
    records, record_paths = read_json_paths(spark, path, paths)
    return load_events(records, record_paths, origin=SOURCE_FILE)


def load_song_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The typed catalogue load from JSON files, fields matched by name."""
    records = read_json_fields(spark, path, STAGING_SONGS.columns, multi_line)
    return stage_songs(records, origin=SOURCE_FILE)
