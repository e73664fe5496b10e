"""Reading a folder of raw inputs and deriving the star schema from it, lazily.

A data folder holds the decoded play log (``listen_events``), the song catalogue
(``song_records``) and the path-mapping file of the log load (``json_paths``), one Parquet
table each. :class:`StarInputs` reads them and builds each staging table, dimension and the
fact on first use, so a report touches only what it needs and each DataFrame is planned
once per report.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starflow.plans import star
from starflow.sources.ingest import stage_events, stage_songs

LOG_TABLE = "listen_events"
CATALOG_TABLE = "song_records"
MAPPING_TABLE = "json_paths"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One raw input table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


class StarInputs:
    """Raw inputs of one data folder and the star schema derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, log_records: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._log_records = log_records

    @cached_property
    def log_records(self) -> DataFrame:
        if self._log_records is not None:
            return self._log_records
        return read_input(self.spark, self.data_dir, LOG_TABLE)

    @cached_property
    def song_records(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, CATALOG_TABLE)

    @cached_property
    def path_mapping(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, MAPPING_TABLE)

    @cached_property
    def staging_events(self) -> DataFrame:
        return stage_events(self.log_records, self.path_mapping)

    @cached_property
    def staging_songs(self) -> DataFrame:
        return stage_songs(self.song_records)

    @cached_property
    def users(self) -> DataFrame:
        return star.build_users(self.staging_events)

    @cached_property
    def songs(self) -> DataFrame:
        return star.build_songs(self.staging_songs)

    @cached_property
    def artists(self) -> DataFrame:
        return star.build_artists(self.staging_songs)

    @cached_property
    def times(self) -> DataFrame:
        return star.build_times(self.staging_events)

    @cached_property
    def songplays(self) -> DataFrame:
        return star.build_songplays(self.staging_events, self.artists, self.songs)
