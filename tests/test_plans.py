"""Physical plans keep the properties the jobs are designed around."""

import re

from pitchside.operators import adjust, reports
from pitchside.plans import history
from pitchside.sources.pages import extract_game_log
from pitchside.sources.tables import read_matches, read_table


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_adjusted_points_shuffles_no_fact_rows(spark, sf001, capsys):
    plan = plan_of(adjust.adjusted_points(read_matches(spark, sf001)), capsys)
    assert "BroadcastHashJoin" in plan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    fact_scans = re.findall(r"Location: InMemoryFileIndex[^\n]*player_match", plan)
    assert len(fact_scans) == 1
    assert "PushedFilters: [IsNotNull(season), IsNotNull(opp), IsNotNull(pos), IsNotNull(venue)]" in plan
    assert "ReadSchema: struct<id:bigint,season:string,pos:string,opp:string,venue:string," \
           "fpts:double,ghost_fpts:double>" in plan


def test_situation_tiers_share_one_aggregated_scan(spark, sf001, capsys):
    stats = adjust.situation_stats(read_matches(spark, sf001))
    stats.collect()
    capsys.readouterr()
    stats.explain()
    plan = capsys.readouterr().out
    final = plan.split("+- == Initial Plan ==")[0]
    assert "partial_count" in final
    assert final.count("ReusedExchange") == 3


def test_game_log_parsed_once_per_page(spark, sf001, capsys):
    plan = plan_of(extract_game_log(read_table(spark, sf001, "profile_pages")), capsys)
    assert plan.count("ArrowEvalPython") == 1 or plan.count("ArrowEvalPython (") == 1
    assert "hashpartitioning(capture_id" in plan


def test_capture_choice_reads_no_html(spark, sf001, capsys):
    plan = plan_of(history.first_complete_capture_job(spark, sf001), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("html" not in s for s in schemas)


def test_rolling_form_windows_are_chunked(spark, sf001, capsys):
    plan = plan_of(reports.rolling_form(read_matches(spark, sf001)), capsys)
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    per_player = [s for s in specs if "player_id" in s]
    assert per_player
    assert all(re.match(r"player_id#\d+L?, _chunk#\d+L?,", s) for s in per_player)
    # The only other window runs over the per-partition counts (one row per partition).
    assert all("_part" in s for s in specs if "player_id" not in s)


def test_top_k_reports_limit_before_the_shuffle(spark, sf001, capsys):
    plan = plan_of(reports.ghost_points_leaders(read_matches(spark, sf001)), capsys)
    assert "WindowGroupLimit" in plan
    capsys.readouterr()
    reports.per90_leaders(read_matches(spark, sf001)).explain()
    simple = capsys.readouterr().out
    partial_at = simple.find("WindowGroupLimit [season")
    assert ", Partial" in simple and partial_at >= 0


def test_whole_table_adjustment_shuffles_no_fact_rows(spark, sf001, capsys):
    plan = plan_of(adjust.adjust_table(read_matches(spark, sf001)), capsys)
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert len(re.findall(r"Location: InMemoryFileIndex[^\n]*player_match", plan)) == 1


def test_no_row_at_a_time_python(spark, sf001, capsys):
    from pitchside.operators import approx
    from pitchside.plans import snapshots

    jobs = [
        adjust.situation_baselines_job, adjust.adjusted_points_collated_job,
        reports.player_season_summary_job, reports.return_streaks_job,
        history.extract_roster_job, history.merge_game_logs_job, history.split_rejects_job,
        snapshots.load_schedule_job, snapshots.status_at_match_job,
        snapshots.player_fixture_outlook_job, approx.stratified_match_sample_job,
    ]
    for job in jobs:
        plan = plan_of(job(spark, sf001), capsys)
        assert "BatchEvalPython" not in plan, job.__name__
