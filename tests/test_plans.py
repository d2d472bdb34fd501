"""Plan shape of every job: native expressions only (no Python UDF), no
cartesian product or nested-loop join, and column pruning at the scan."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from offerlens.operators import bidding, intervals, lifecycle, snapshots
from offerlens.plans import bidding_reports, history_reports, ingest_jobs, market_reports, snapshot_reports
from offerlens.plans.ingest_jobs import append_offers
from offerlens.sources import offers_in, read_offers

JOBS = sorted(
    ((mod.__name__.split(".")[-1], name, fn)
     for mod in (bidding_reports, snapshot_reports, history_reports, market_reports, ingest_jobs)
     for name, fn in inspect.getmembers(mod, inspect.isfunction)
     if name.startswith("run_") and fn.__module__ == mod.__name__),
    key=lambda job: job[1])

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]

# Jobs whose search within a group has no native expression run it in pandas.
SEARCHES = {"run_relisted_offers": "ArrowEvalPython", "run_demand_turning_points": "FlatMapGroupsInPandas"}


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[j[1] for j in JOBS])
def test_plan_is_native_and_pruned(spark, sf0001, module, name, fn):
    df = fn(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        if word == SEARCHES.get(name) or (name in SEARCHES and word == "PythonUDF"):
            continue
        assert word not in plan, f"{name}: {word}"
    for schema in re.findall(r"ReadSchema: struct<([^>\n]*)", plan):
        if "offer_snapshots" in plan and "body" not in schema and name not in (
                "run_latest_snapshot", "run_duplicate_samples", "run_occupancy_then_latest_report"):
            assert schema.count(":") < 17, f"{name} reads every column: {schema}"


@pytest.fixture(scope="module")
def dated(spark, sf0001, tmp_path_factory):
    """The offer table partitioned by date."""
    path = str(tmp_path_factory.mktemp("offers") / "t")
    append_offers(offers_in(spark, sf0001), path)
    return read_offers(spark, path)


SINCE = "2026-03-05 00:00:00"


def test_newest_snapshot_of_a_dated_table(spark, sf0001, dated):
    expected = sorted(r.row_id for r in snapshots.latest_snapshot(offers_in(spark, sf0001)).collect())
    assert expected and sorted(r.row_id for r in snapshots.latest_snapshot(dated).collect()) == expected
    assert bidding.bid_guide(dated).exceptAll(bidding.bid_guide(offers_in(spark, sf0001))).isEmpty()
    assert intervals.machine_occupancy(dated).exceptAll(
        intervals.machine_occupancy(offers_in(spark, sf0001))).isEmpty()


def _steps(df) -> tuple[int, int]:
    """Sorts and hash shuffles in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"\bSort \[", plan)), len(re.findall(r"\bExchange hashpartitioning", plan))


def test_spells_sort_the_polls_once(spark, sf0001):
    assert _steps(lifecycle.state_spells(offers_in(spark, sf0001))) == (1, 1)


def test_spells_of_a_large_table_take_more_tasks(spark):
    polls = spark.range(3_000_000).selectExpr(
        "id AS row_id", "1 + id % 30000 AS offer_id", "timestamp_seconds(360 * (id DIV 30000)) AS ts",
        "'available' AS availability_state", "'RTX 4090' AS gpu_name")
    tasks = lifecycle.state_spells(polls).groupBy(F.spark_partition_id()).agg(F.sum("samples").alias("polls")).collect()
    assert sum(t.polls for t in tasks) == 3_000_000
    assert max(t.polls for t in tasks) < 1.1 * lifecycle.TASK_ROWS
