"""Sorting of reports, the combined report and the stored rollup.  All rows are made up."""

from __future__ import annotations

import os

import pytest

from frames import assert_same_rows
from offerlens.operators import intervals, latest, pricing
from offerlens.plans import history_reports, ingest_jobs, market_reports
from offerlens.schema import ROLLUP
from offerlens.sources import offers_in, read_parquet


@pytest.mark.parametrize("spec,order", [
    ("price_util_avg", ["c", "b", "a", "d"]), ("-price_util_avg", ["c", "b", "a", "d"]),
    ("+price_util_avg", ["d", "a", "b", "c"]), ("no_such_column", ["a", "b", "c", "d"]), (None, ["a", "b", "c", "d"])])
def test_sorted_report(spark, spec, order):
    # NULL is the smallest value.
    rows = [(1, "a", "1x", 1.0), (2, "b", "1x", 2.0), (3, "c", "1x", 3.0), (4, "d", "1x", None)]
    report = spark.createDataFrame(rows, "util_rank int, gpu_name string, gpus string, price_util_avg double")
    got = latest.sort_report(report, spec).collect()
    assert [r.gpu_name for r in got] == order and [r.position for r in got] == [1, 2, 3, 4]


def test_ties_of_a_sorted_report_keep_the_default_order(spark):
    rows = [(2, "b", "1x", 1.0), (1, "c", "1x", 1.0), (2, None, "1x", 1.0)]
    report = spark.createDataFrame(rows, "util_rank int, gpu_name string, gpus string, price_util_avg double")
    assert [r.gpu_name for r in latest.sort_report(report, "price_util_avg").collect()] == ["c", None, "b"]


def test_combined_report_holds_both_reports_in_order(spark, sf0001):
    offers = offers_in(spark, sf0001)
    both = history_reports.run_occupancy_then_latest_report(spark, sf0001).collect()
    occupied = [r.offer_id for r in intervals.offer_occupancy(offers).collect()]
    ranked = [(r.gpu_name, r.gpus) for r in latest.latest_report(offers).collect()]
    assert [r.offer_id for r in both[:len(occupied)]] == occupied
    assert [(r.gpu_name, r.gpus) for r in both[len(occupied):]] == ranked


def test_rerun_of_the_stored_rollup_replaces_only_its_dates(spark, sf0001, tmp_path):
    offers, path = offers_in(spark, sf0001), str(tmp_path / "rollup")
    market_reports.write_daily_rollup(offers, path)
    market_reports.write_daily_rollup(offers.where("ts >= '2026-03-07'"), path)
    stored = read_parquet(spark, path, ROLLUP).select(*pricing.ROLLUP_COLUMNS)
    assert_same_rows(stored.toPandas(), pricing.daily_rollup(offers).toPandas())


def test_listing_dumps_become_snapshots_of_their_tagged_offers(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    stored = ingest_jobs.run_ingest_listing_dumps(spark, folder)
    tagged = ingest_jobs.run_tag_market_states(spark, folder).withColumnRenamed("source_state", "availability_state")
    assert_same_rows(stored.toPandas(), tagged.toPandas())
    assert stored.where("(availability_state = 'rented') != (rented = 1)").isEmpty()
