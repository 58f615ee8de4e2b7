"""What each statistic is really worth: scoring weights recovered from stored matches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.scoring import DEFAULT_WEIGHTS, POSITION_WEIGHTS
from pitchside.schema import COUNTER_COLUMNS
from pitchside.session import ship_package
from pitchside.sources.tables import read_matches

_TERMS = ("constant", *COUNTER_COLUMNS)
# Directions in which the scaled statistics vary less than this can't be told apart.
_SMALLEST = 1e-12


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of every two columns, for each position in a batch."""
    upper = np.triu_indices(len(_TERMS) + 1)
    for batch in batches:
        pos = batch.column(0).dictionary_encode()
        codes = pos.indices.to_numpy()
        table = np.column_stack([np.ones(len(batch)), *[c.to_numpy().astype(float) for c in batch.columns[1:]]])
        for code, name in enumerate(pos.dictionary.to_pylist()):
            rows = table[codes == code]
            sums = (rows.T @ rows)[upper]
            yield pa.RecordBatch.from_pydict({
                "pos": pa.array([name] * len(sums)), "place": pa.array(np.arange(len(sums))), "value": pa.array(sums)})


def _least_squares(sums: pd.DataFrame) -> pd.DataFrame:
    """The weights of one position, from its sums of products."""
    size = len(_TERMS) + 1
    full = np.zeros((size, size))
    full[np.triu_indices(size)] = sums.sort_values("place")["value"]
    full += np.triu(full, 1).T
    scale = np.sqrt(np.diag(full)[:-1])
    used = scale > 0
    scaled = full[:-1, :-1][np.ix_(used, used)] / np.outer(scale[used], scale[used])
    wanted = full[:-1, -1][used] / scale[used]
    spread, directions = np.linalg.eigh(scaled)
    kept = spread > _SMALLEST * spread.max()
    inverse = (directions[:, kept] / spread[kept]) @ directions[:, kept].T
    found = inverse @ wanted
    found += inverse @ (wanted - scaled @ found)  # takes out most of the rounding error
    weights = np.zeros(len(_TERMS))
    weights[used] = found / scale[used]
    pos = sums["pos"].iloc[0]
    assumed = dict(zip(("goals", "assists", "clean_sheets"), map(float, POSITION_WEIGHTS.get(pos, DEFAULT_WEIGHTS))))
    return pd.DataFrame({"pos": pos, "stat": _TERMS, "n_matches": int(full[0, 0]), "weight": weights,
                         "assumed_weight": pd.Series([assumed.get(stat) for stat in _TERMS], dtype=float)})


def scoring_rule_fit(matches: DataFrame) -> DataFrame:
    """``pos, stat, n_matches, weight, assumed_weight``: points that each statistic earns at a position.

    The weights, with one for a constant, explain the points of a position's
    matches with the least squared error. ``assumed_weight`` is what ghost
    points take for goals, assists and clean sheets. A statistic that never
    occurs weighs 0. Matches that lack the position, points or a statistic
    don't count.

    Tasks reduce their matches to sums of products, which Spark adds up; only
    those few hundred sums of a position meet in one place.
    """
    ship_package(matches.sparkSession)
    rows = matches.select("pos", *COUNTER_COLUMNS, "fpts").dropna()
    sums = rows.mapInArrow(_products, "pos string, place long, value double").groupBy("pos", "place").agg(
        F.sum("value").alias("value"))
    return sums.groupBy("pos").applyInPandas(
        _least_squares, "pos string, stat string, n_matches long, weight double, assumed_weight double")


def scoring_rule_fit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring_rule_fit(read_matches(spark, source_dir))
