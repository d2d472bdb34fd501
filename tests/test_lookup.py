"""Lookups return exactly the matching rows and read a small part of the table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from offerlens.session import new_run_dir
from offerlens.sources import lookup, offers_in

# Row groups and pages of a test-sized table in proportion to those of a large one.
SMALL = {"parquet.block.size": "20000", "parquet.page.row.count.limit": "200", "parquet.page.size.row.check.min": "100",
         "parquet.page.size": "4000", "parquet.block.size.row.check.min": "100",
         "parquet.bloom.filter.enabled#machine_id": "true"}


@pytest.fixture(scope="module")
def offers(spark, data_root):
    return offers_in(spark, os.path.join(data_root, "sf0.1"))


@pytest.fixture(scope="module")
def table(spark, offers):
    path, before = f"{new_run_dir(spark, 'lookup')}/offers", lookup.ROW_GROUPS
    lookup.ROW_GROUPS = SMALL
    lookup.write_lookup_table(offers, path)
    lookup.ROW_GROUPS = before
    return path


def rows_read(df):
    """Rows that the scan of an executed query produced."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.head().metrics().apply("numOutputRows").value()


def lookups(offers):
    machine = offers.where("machine_id != 0").groupBy("machine_id").count().orderBy("count", "machine_id").first().machine_id
    segment = offers.where("gpu_name is not null").groupBy("gpu_name", "num_gpus").count().where("count > 20").orderBy("count", "gpu_name").first()
    return [{"machine_id": machine}, {"gpu_name": segment.gpu_name, "num_gpus": segment.num_gpus},
            {"since": "2026-03-04 01:00:00", "until": "2026-03-04 02:00:00"},
            {"gpu_name": "RTX 4090", "num_gpus": 1, "since": "2026-03-04 01:00:00", "until": "2026-03-04 12:00:00"}]


def test_few_rows_need_a_small_part(spark, offers, table):
    total = offers.count()
    for wanted in lookups(offers):
        found = lookup.lookup_offers(spark, table, **wanted)
        expected = offers
        for name, value in wanted.items():
            test = {"since": F.col("ts") >= F.lit(value), "until": F.col("ts") <= F.lit(value)}
            expected = expected.where(test.get(name, F.col(name if name not in test else "ts") == F.lit(value)))
        assert found.count() and sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
        assert rows_read(found) < 0.05 * total, (wanted, rows_read(found), total)


@pytest.mark.parametrize("scale", ["odd"])
def test_whole_table_twice_and_later_polls(spark, data_root, scale):
    rows, path = offers_in(spark, os.path.join(data_root, scale)), f"{new_run_dir(spark, 'lookup')}/offers"
    early, late = rows.where("ts < '2026-03-07'"), rows.where("ts >= '2026-03-07'")
    for _ in range(2):
        lookup.write_lookup_table(early, path)
    assert sorted(map(str, lookup.lookup_offers(spark, path).collect())) == sorted(map(str, early.collect()))
    lookup.add_to_lookup_table(late, path)
    assert sorted(map(str, lookup.lookup_offers(spark, path).collect())) == sorted(map(str, rows.collect()))
    zero = lookup.lookup_offers(spark, path, machine_id=0).count()
    assert zero == rows.where("machine_id = 0").count() > 0
