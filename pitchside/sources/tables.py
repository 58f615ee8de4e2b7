"""Access to the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.schema import FACT_COLUMNS
from pitchside.session import path_exists


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of table ``name`` in ``source_dir`` (``name.parquet`` or ``name/``)."""
    base = source_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    if path_exists(spark, single):
        return single
    return f"{base}/{name}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, source_dir, name))


def read_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored per-match fact table, columns in stored order."""
    return read_table(spark, source_dir, "player_match").select(*FACT_COLUMNS)
