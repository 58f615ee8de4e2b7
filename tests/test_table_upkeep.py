"""Season deletes, refreshes, re-adjustment and de-duplication of the stored table."""

import datetime as dt

from pyspark.sql import functions as F

from pitchside.operators.adjust import adjust_table
from pitchside.plans import history, load
from pitchside.sources.tables import read_matches, read_table
from tests.fixtures import fact_rows


def test_refresh_current_season(spark, sf001):
    stored = read_matches(spark, sf001)
    latest, max_id = stored.agg(F.max("season"), F.max("id")).first()
    got = history.refresh_current_season_job(spark, sf001)
    kept = got.where(F.col("id") <= max_id)
    want_kept = stored.where(F.col("season").isNull() | (F.col("season") != latest))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, want_kept.collect()), key=str)
    batch = load.screened_records(read_table(spark, sf001, "roster_pages"),
                                  read_table(spark, sf001, "profile_pages"), max_seasons=1)
    n_batch = batch.where("reject_reason IS NULL").count()
    new_ids = sorted(r.id for r in got.where(F.col("id") > max_id).select("id").collect())
    assert new_ids == list(range(max_id + 1, max_id + 1 + n_batch))
    assert got.where(F.col("id") > max_id).where("adjusted_fpts IS NOT NULL").count() == 0


def test_refresh_and_readjust_equals_adjusting_the_refresh(spark, sf001):
    refreshed = history.refresh_current_season_job(spark, sf001)
    want = adjust_table(refreshed)
    got = history.refresh_and_readjust_job(spark, sf001)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
