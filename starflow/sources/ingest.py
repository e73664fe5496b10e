"""Typed staging loads of the play log and the song catalogue.

Both loads take decoded records (a DataFrame whose columns are the JSON fields, either read
from JSON files by :mod:`starflow.sources.json_files` or stored as Parquet) and turn them
into the typed staging tables of :mod:`starflow.schema`:

* the log load fills the 18 ``staging_events`` columns through a path mapping, converts
  each value to its column type and rejects any value that does not fit;
* the catalogue load matches fields to ``staging_songs`` columns by name and cuts strings
  that exceed their byte limit to whole characters.

Every conversion is a built-in column expression, so a load is one scan and one projection
with no shuffle. In the default mode a bad value raises inside the projection, which fails
the job before anything is committed. :func:`split_event_load` instead separates the bad
rows, with their reasons, from the rows that load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.functions.dates import from_epoch_millis
from starflow.functions.text import utf8_prefix
from starflow.schema import STAGING_EVENTS, STAGING_SONGS, TableSpec
from starflow.sources.paths import read_path_mapping, resolve_path

_INT_RANGES = {
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
}

# Columns whose text must be plain digits: the listener id takes no sign and no blanks.
_DIGITS_ONLY = frozenset({"userId"})

# Text columns that hold a number, written with one decimal however the source spells it.
_NUMBER_TEXT = frozenset({"registration"})


@dataclass(frozen=True)
class Converted:
    """A staging value and, when the source value cannot be loaded, the reason why."""

    value: Column
    problem: Column


def _text_of_number(source: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        # Fractional numbers are written with one decimal, as the log writes them; whole
        # values (epoch milliseconds) take a fast path around the general formatter.
        value = source.cast("double")
        whole = (value == F.floor(value)) & (F.abs(value) < F.lit(1e15))
        return (
            F.when(whole, F.concat(value.cast("bigint").cast("string"), F.lit(".0")))
            .when(value.isNotNull(), F.format_string("%.1f", value))
        )
    return source.cast("string")


def _to_string(column: str, source: Column, dtype: T.DataType, limit: int, cut: bool) -> Converted:
    if isinstance(dtype, T.StringType):
        text = source
        if column in _NUMBER_TEXT:
            text = F.coalesce(_text_of_number(source.try_cast("double"), T.DoubleType()), source)
    else:
        text = _text_of_number(source, dtype)
    if cut:
        return Converted(utf8_prefix(text, limit), F.lit(None).cast("string"))
    problem = F.when(F.octet_length(text) > limit, F.lit(f"too_long:{column}"))
    return Converted(text, problem)


def _to_integer(column: str, source: Column, dtype: T.DataType, target: str) -> Converted:
    low, high = _INT_RANGES[target]
    if isinstance(dtype, T.StringType):
        text = F.nullif(source, F.lit(""))
        pattern = r"\A[0-9]+\z" if column in _DIGITS_ONLY else r"\A-?[0-9]+\z"
        # A well-formed number too large for a bigint cannot fit the column either.
        number = text.try_cast("bigint")
        well_formed = text.rlike(pattern) & number.isNotNull()
        if column in _DIGITS_ONLY:
            fits = well_formed & number.between(low, high)
            problem = F.when(text.isNotNull() & ~F.coalesce(fits, F.lit(False)), F.lit("user_id"))
        else:
            problem = (
                F.when(text.isNull(), F.lit(None))
                .when(~F.coalesce(well_formed, F.lit(False)), F.lit(f"type:{column}"))
                .when(~number.between(low, high), F.lit(f"range:{column}"))
            )
        return Converted(number.cast(target), problem)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        problem = (
            F.when(source.isNull(), F.lit(None))
            .when(source != F.floor(source), F.lit(f"type:{column}"))
            .when(~source.between(low, high), F.lit(f"range:{column}"))
        )
        return Converted(source.try_cast(target), problem)
    problem = F.when(~source.between(low, high), F.lit(f"range:{column}"))
    return Converted(source.try_cast(target), problem)


def _to_double(column: str, source: Column, dtype: T.DataType) -> Converted:
    if isinstance(dtype, T.StringType):
        text = F.nullif(source, F.lit(""))
        value = text.try_cast("double")
        problem = F.when(text.isNotNull() & value.isNull(), F.lit(f"type:{column}"))
        return Converted(value, problem)
    return Converted(source.cast("double"), F.lit(None).cast("string"))


def _to_timestamp(column: str, source: Column, dtype: T.DataType) -> Converted:
    """Epoch milliseconds (number or numeric text) to a zone-free timestamp."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return Converted(source.cast("timestamp_ntz"), F.lit(None).cast("string"))
    if isinstance(dtype, T.StringType):
        text = F.nullif(source, F.lit(""))
        millis = text.try_cast("decimal(38,3)")
        problem = F.when(
            text.isNotNull() & (millis.isNull() | (millis != F.floor(millis))), F.lit(f"type:{column}")
        )
        return Converted(from_epoch_millis(millis.try_cast("bigint")), problem)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        problem = F.when(source != F.floor(source), F.lit(f"type:{column}"))
        return Converted(from_epoch_millis(source.try_cast("bigint")), problem)
    return Converted(from_epoch_millis(source.cast("bigint")), F.lit(None).cast("string"))


def convert(column: str, source: Column, dtype: T.DataType, spec: TableSpec, cut: bool) -> Converted:
    """Convert one source value to the type of ``spec``'s ``column``."""
    target = spec.type_of(column)
    if isinstance(target, T.StringType):
        return _to_string(column, source, dtype, spec.string_limit(column), cut)
    if isinstance(target, T.ShortType):
        return _to_integer(column, source, dtype, "smallint")
    if isinstance(target, T.IntegerType):
        return _to_integer(column, source, dtype, "int")
    if isinstance(target, T.LongType):
        return _to_integer(column, source, dtype, "bigint")
    if isinstance(target, T.DoubleType):
        return _to_double(column, source, dtype)
    if isinstance(target, T.TimestampNTZType):
        return _to_timestamp(column, source, dtype)
    raise TypeError(f"no conversion to {target} for {spec.name}.{column}")


def _origin(records: DataFrame, origin: str | None) -> Column:
    if origin and origin in records.columns:
        return F.coalesce(F.col(origin), F.lit("?"))
    return F.lit("input")


def _fail_on(converted: Converted, spec: TableSpec, column: str, source: Column, where: Column) -> Column:
    """The converted value, or a job failure naming the table, column and reason.

    The message is kept short so the projection stays small enough for generated code to
    run compiled; the offending rows are listed by :func:`event_violations`.
    """
    message = F.concat(F.lit(f"{spec.name} load failed on {column}: "), converted.problem, F.lit(" in "), where)
    return F.when(converted.problem.isNotNull(), F.raise_error(message)).otherwise(converted.value)


def _event_sources(records: DataFrame, paths: Sequence[str]) -> list[tuple[str, Column, T.DataType]]:
    columns = STAGING_EVENTS.columns
    if len(paths) != len(columns):
        raise ValueError(f"{len(paths)} paths for {len(columns)} staging_events columns")
    out = []
    for column, path in zip(columns, paths):
        source, dtype = resolve_path(records, path)
        out.append((column, source, dtype))
    return out


def load_events(
    records: DataFrame, paths: Sequence[str], origin: str | None = "log_file", keep: Sequence[str] = ()
) -> DataFrame:
    """Typed ``staging_events`` rows from decoded log records; any bad value fails the job.

    ``paths[n]`` names the field that fills staging column n. ``origin`` is a record column
    naming the delivered file, used in error messages. Columns of ``keep`` are added as they are.
    """
    where = _origin(records, origin)
    projected = []
    for column, source, dtype in _event_sources(records, paths):
        converted = convert(column, source, dtype, STAGING_EVENTS, cut=False)
        projected.append(_fail_on(converted, STAGING_EVENTS, column, source, where).alias(column))
    return records.select(*projected, *keep)


def stage_events(records: DataFrame, mapping: DataFrame, origin: str | None = "log_file") -> DataFrame:
    """The log load: check the path mapping first, then convert every record."""
    paths = read_path_mapping(mapping, len(STAGING_EVENTS.columns))
    return load_events(records, paths, origin)


def event_problems(records: DataFrame, paths: Sequence[str]) -> Column:
    """An array of the reasons a record cannot load; empty when it loads."""
    problems = [
        convert(column, source, dtype, STAGING_EVENTS, cut=False).problem
        for column, source, dtype in _event_sources(records, paths)
    ]
    return F.filter(F.array(*problems), lambda p: p.isNotNull())


def event_violations(
    records: DataFrame, paths: Sequence[str], keep: Sequence[str] = ("log_file", "ts", "userId")
) -> DataFrame:
    """One row per (record, reason) the typed log load would reject, with ``keep`` columns."""
    kept = [F.col(f"`{c}`") for c in keep if c in records.columns]
    return records.select(*kept, F.explode(event_problems(records, paths)).alias("reason"))


def split_event_load(
    records: DataFrame, paths: Sequence[str], keep: Sequence[str] = ("log_file", "ts", "userId")
) -> tuple[DataFrame, DataFrame]:
    """The log load in quarantine mode: (rows that load, rejected rows with reasons)."""
    flagged = records.withColumn("_problems", event_problems(records, paths))
    good = flagged.where(F.size("_problems") == 0).drop("_problems")
    loaded = load_events(good, paths, origin=None)
    rejected = flagged.select(
        *[F.col(f"`{c}`") for c in keep if c in records.columns],
        F.explode("_problems").alias("reason"),
    )
    return loaded, rejected


def _song_source(records: DataFrame, column: str) -> tuple[Column, T.DataType]:
    names = [f.name for f in records.schema.fields]
    if column in names:
        return F.col(f"`{column}`"), records.schema[column].dataType
    return F.lit(None).cast("string"), T.StringType()


def stage_songs(records: DataFrame, origin: str | None = "song_file") -> DataFrame:
    """The catalogue load: fields by exact name, long strings cut, bad values fail the job."""
    where = _origin(records, origin)
    projected = []
    for column in STAGING_SONGS.columns:
        source, dtype = _song_source(records, column)
        converted = convert(column, source, dtype, STAGING_SONGS, cut=True)
        projected.append(_fail_on(converted, STAGING_SONGS, column, source, where).alias(column))
    return records.select(*projected)


def song_truncations(records: DataFrame, origin: str = "song_file") -> DataFrame:
    """Every catalogue string the load cuts: its record, column, bytes before and after."""
    rows = []
    for column in STAGING_SONGS.string_columns:
        if column not in records.columns:
            continue
        limit = STAGING_SONGS.string_limit(column)
        value = F.col(f"`{column}`")
        rows.append(
            F.when(
                F.octet_length(value) > limit,
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.octet_length(value).alias("original_bytes"),
                    F.octet_length(utf8_prefix(value, limit)).alias("kept_bytes"),
                ),
            )
        )
    cuts = F.filter(F.array(*rows), lambda r: r.isNotNull())
    return records.select(F.col(origin).alias(origin), F.explode(cuts).alias("cut")).select(
        origin, "cut.column_name", "cut.original_bytes", "cut.kept_bytes"
    )
