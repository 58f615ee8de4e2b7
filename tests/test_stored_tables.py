"""Versions of stored tables, incremental upkeep, merging, and daily runs by separate processes."""

import os
import subprocess
import sys

import pytest

from pitchside.operators.adjust import adjust_table
from pitchside.plans import load
from pitchside.schema import FACT_COLUMNS
from pitchside.sinks.tables import Tables, part_name
from pitchside.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_changes_share_unchanged_parts_and_can_be_undone(spark, tmp_path):
    schema, path = "k long, season string", str(tmp_path)
    seasons = ["2020-2021", None, "", "a/b=c", "~null", "x" * 200]
    tables = Tables(spark, path)
    tables.replace("t", spark.createDataFrame(list(enumerate(seasons)), schema), "season")
    tables.replace("other", spark.createDataFrame([], schema))
    assert Tables(spark, path).version is None  # nothing is visible yet
    tables.commit()
    before = Tables(spark, path).parts("t")
    assert set(before) == {part_name(s) for s in seasons} and len(before) == len(seasons)

    late = Tables(spark, path)
    change = Tables(spark, path)
    change.replace_parts("t", spark.createDataFrame([(9, "a/b=c"), (10, "new")], schema), "season", [part_name("a/b=c")])
    change.append("t", spark.createDataFrame([(11, None)], schema), "season", "monday")
    change.append("t", spark.createDataFrame([(11, None)], schema), "season", "monday")
    change.commit()
    now = Tables(spark, path)
    assert sorted(r["k"] for r in now.read("t", schema).collect()) == [0, 1, 2, 4, 5, 9, 10, 11]
    assert {r["k"] for r in now.read("t", schema, [part_name(None)]).collect()} == {1, 11}
    assert all(now.parts("t")[part_name(s)] == before[part_name(s)] for s in ("2020-2021", "", "~null"))
    with pytest.raises(RuntimeError):
        late.commit()

    now.undo()
    assert Tables(spark, path).parts("t") == before and Tables(spark, path).read("other", schema).count() == 0
    assert not Tables(spark, path).has_batch("t", "monday")
    with pytest.raises(ValueError):
        Tables(spark, path).undo()


def merged_one_by_one(stored, records):
    """Stored rows and records as dicts; what merging them must give."""
    first = {}
    for r in sorted(records, key=lambda r: (r["player_id"], r["season_idx"], r["row_idx"])):
        first.setdefault((r["player_id"], r["match_date"]), r)
    keep = ("id", "adjusted_fpts", "adjusted_ghost_fpts")
    out = []
    for row in stored:
        new = first.get((row["player_id"], row["match_date"]))
        out.append({c: row[c] if c in keep or new is None else new[c] for c in FACT_COLUMNS})
    have = {(r["player_id"], r["match_date"]) for r in stored}
    top = max((r["id"] for r in stored), default=0)
    for k, new in enumerate([r for match, r in first.items() if match not in have]):
        out.append({c: top + 1 + k if c == "id" else None if c in keep else new[c] for c in FACT_COLUMNS})
    return sorted((tuple(r[c] for c in FACT_COLUMNS) for r in out), key=str)


DAILY = """
import sys
from pyspark.sql import SparkSession
from pitchside.plans import daily
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.session.timeZone", "UTC").config("spark.checkpoint.dir", sys.argv[3]).getOrCreate())
step, folder, _, path = sys.argv[1:]
inputs = daily.Inputs.read(spark, folder)
if step == "first":
    early = inputs.profile_pages.where("fetched_at < '2026-12-31'")
    daily.full_load(spark, daily.Inputs(**{**vars(inputs), "profile_pages": early, "status_exports": inputs.status_exports.limit(0)}), path, step)
elif step == "undo":
    daily.undo_update(spark, path)
else:
    daily.daily_update(spark, inputs, path, step)
"""
