"""starflow: a star-schema ELT library for song-play event logs, built on Spark DataFrames.

Typed JSON ingestion into staging tables, latest-record dimensions, a calendar dimension,
a fact resolved by natural keys, star queries, key audits, incremental and streaming loads.
"""

__version__ = "0.1.0"
