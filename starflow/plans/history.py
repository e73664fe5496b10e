"""Past profiles of listeners, which the users dimension overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflow.functions.dates import utc_date
from starflow.plans import star
from starflow.plans.inputs import StarInputs
from starflow.sources.tables import create_table, open_database, write_batch

PROFILE = {"firstName": "first_name", "lastName": "last_name", "gender": "gender", "level": "level"}


def _changes(profiles: DataFrame, *key: str) -> DataFrame:
    """The first row of each run of equal profiles per ``key``, in time order."""
    before = F.lag("profile").over(Window.partitionBy(*key).orderBy("valid_from"))
    return profiles.withColumn("_before", before).where(~F.col("profile").eqNullSafe(F.col("_before"))).drop("_before")


def profile_periods(staged_events: DataFrame) -> DataFrame:
    """Each listener's profiles with the time from which and, but for the last, to which they held.

    If plays at one instant differ, the profile that sorts first counts, nulls last. Days are reduced
    to their changes first, so a busy listener's plays are spread over tasks.
    """
    # A null sorts last by the flag before each value.
    profile = F.struct(*[c for name in PROFILE for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    instants = (
        star.identified_plays(staged_events)
        .where(F.col("ts").isNotNull())
        .groupBy(F.col("userId").cast("string").alias("user_id"), F.col("ts").alias("valid_from"))
        .agg(F.min(profile).alias("profile"))
    )
    daily = _changes(instants.withColumn("day", utc_date("valid_from")), "user_id", "day")
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return _changes(daily, "user_id").select(
        "user_id", *[F.col(f"profile.{name}").alias(column) for name, column in PROFILE.items()],
        "valid_from", following.alias("valid_to"),
    )


def users_history(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Write the table ``users_history`` of a database (by default a new one) and return it."""
    periods = profile_periods(StarInputs(spark, data_dir).staging_events)
    table = f"{open_database(spark, database)}.users_history"
    create_table(spark, table, periods.schema)
    write_batch(periods, table, 0)
    return spark.table(table).drop("batch")
