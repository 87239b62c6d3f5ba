"""Physical plans: strategies chosen by hints, pruning, top-k limits, no Python on default paths."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from patrolstat.operators.joins import join_with_hint
from patrolstat.plans import calendar, common, income, nearest, quality, time_of_day


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "hint, operator",
    [
        ("broadcast", "BroadcastHashJoin"),
        ("merge", "SortMergeJoin"),
        ("shuffle_hash", "ShuffledHashJoin"),
        ("shuffle_replicate_nl", "CartesianProduct"),
    ],
)
def test_join_hints_pick_the_named_join(spark, odd, hint, operator):
    df = income.per_capita(common.blocks(spark, odd), common.income(spark, odd), hint)
    assert operator in plan(df)


def test_broadcast_beyond_its_bound_falls_back_to_sort_merge(spark, odd):
    left = common.income(spark, odd)
    right = common.income(spark, odd).select("zip_code").distinct()
    p = plan(join_with_hint(left, right, "zip_code", hint="broadcast", broadcast_max_rows=1))
    assert "SortMergeJoin" in p and "BroadcastHashJoin" not in p


def test_unknown_hint_is_refused(spark, odd):
    with pytest.raises(ValueError):
        income.per_capita(common.blocks(spark, odd), common.income(spark, odd), "nested_loop")


def test_scans_read_only_the_columns_used(spark, odd):
    p = plan(time_of_day.street_share(common.crimes(spark, odd)))
    assert "ReadSchema: struct<time_occ:string,premis_desc:string>" in p
    blocks = plan(common.blocks(spark, odd).select("zcta20", "pop20"))
    assert "geometry" not in blocks.split("ReadSchema:")[1].split("\n")[0]


def test_default_paths_stay_in_the_jvm(spark, odd):
    crimes = common.crimes(spark, odd)
    for df in (
        time_of_day.street_share(crimes),
        calendar.top_months(crimes),
        nearest.division_stats(nearest.nearest_per_incident(crimes, common.stations(spark, odd))),
    ):
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_top_months_limits_each_year_before_the_window(spark, odd):
    assert "WindowGroupLimit" in plan(calendar.top_months(common.crimes(spark, odd)))


def test_nearest_station_plans_no_join_and_aggregates_partially(spark, odd):
    p = plan(nearest.nearest_per_incident(common.crimes(spark, odd), common.stations(spark, odd)))
    assert "Join" not in p and "CartesianProduct" not in p
    assert "partial_min" in p


def test_caller_labeller_runs_in_arrow_batches(spark, odd):
    df = time_of_day.street_share_with_labeller(common.crimes(spark, odd), lambda t: "all")
    assert "ArrowEvalPython" in plan(df)


def test_latest_reports_never_shuffle_rows_of_single_numbers(spark, odd, monkeypatch):
    crimes = common.crimes(spark, odd)
    expected = {r.dr_no for r in crimes.select("dr_no").collect()}
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as with more repeated numbers than can be broadcast
    try:
        assert "SortMergeJoin" not in plan(quality.latest_reports(crimes))
        for words in (quality.MARK_WORDS, 1):  # with one word, most numbers share a mark
            monkeypatch.setattr(quality, "MARK_WORDS", words)
            found = quality.latest_reports(crimes)
            assert sorted(r.dr_no for r in found.collect()) == sorted(expected)
            assert found.exceptAll(crimes).isEmpty()
    finally:
        spark.conf.set(key, before)
