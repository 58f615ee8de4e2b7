"""Small hand-built inputs for tests. All names, codes and values are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.schema import FACT_COLUMNS, FACT_SCHEMA


def fact_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Fact-table rows from dicts; absent columns are NULL; ids are numbered if absent."""
    full = []
    for i, r in enumerate(rows, start=1):
        row = {c: None for c in FACT_COLUMNS}
        row["id"] = i
        row["player_id"] = "p"
        row.update(r)
        full.append(tuple(row[c] for c in FACT_COLUMNS))
    return spark.createDataFrame(full, FACT_SCHEMA)


def repeat(n: int, **values) -> list[dict]:
    return [dict(values) for _ in range(n)]
