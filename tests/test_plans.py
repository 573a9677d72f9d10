"""Physical plan checks: one exchange for the career job, no Python outside imputation,
column pruning at the scan."""

from data_folders import folder
from courtside.operators.history import player_matches, rolling_table
from courtside.plans.analysis import analyse, career_table
from courtside.plans.features import matchups_as_stored
from courtside.plans.matches import load_clean_matches
from courtside.plans.roster import load_audit


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_career_job_shuffles_player_rows_once(spark):
    plan = plan_text(career_table(spark, folder("sf0.01")))
    assert plan.count("Exchange") == 1, plan
    assert "Window" in plan and "HashAggregate" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(career_table(spark, folder("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans
    assert all("winner_ioc" not in s and "draw_size" not in s and "minutes" not in s for s in scans)


def test_matchups_broadcast_the_player_lookup(spark):
    plan = plan_text(matchups_as_stored(spark, folder("sf0.01")))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_counting_player_rows_reads_names_only(spark):
    counted = player_matches(load_clean_matches(spark, folder("sf0.01"))).groupBy("player_name").count()
    scans = [line for line in plan_text(counted).splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans and all("winner_name" in s and "w_ace" not in s and "_rank" not in s for s in scans)


def test_audit_counts_matchups_without_new_lookups(spark):
    assert plan_text(load_audit(spark, folder("sf0.001"))).count("BroadcastHashJoin") == 2  # of the skipped matches


def test_analysis_computes_the_rolling_table_once(spark):
    result = analyse(load_clean_matches(spark, folder("sf0.001")))
    assert all("Window" not in plan_text(df) for df in (result.rolling, result.career))


def test_win_rates_cost_the_same_for_any_window(spark):
    rates = rolling_table(load_clean_matches(spark, folder("sf0.001"))).select("rolling_win_rate", "rolling_win_rate_clay")
    assert "RowFrame, -19" not in plan_text(rates)
