"""The rebuilt offer table, whole-table replacement and combined polls.  Made-up rows except where tables are read."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import types as T

from offerlens.operators.rebuild import complete_offers, nearest_flags
from offerlens.plans import ingest_jobs
from offerlens.schema import SNAPSHOT_COLUMNS, SNAPSHOT_FIELDS
from offerlens.session import new_run_dir
from offerlens.sources import TableNotFoundError, offers_in, read_legacy_export, read_poll_responses, table_path
from offerlens.sources.versions import read_current, replace_table

SNAPSHOTS = T.StructType(SNAPSHOT_FIELDS)


def completed(rows):
    """Distinct rows with filled gaps, looking through all rows of the machine for each."""
    given = defaultdict(lambda: defaultdict(list))
    for r in rows:
        for flag in ("verified", "deverified"):
            if r[flag] is not None and r["machine_id"] != 0:
                given[flag, r["machine_id"]][r["ts"]].append(r[flag])
    out = set()
    for r in rows:
        r = dict(r)
        for flag in ("verified", "deverified"):
            if r[flag] is None:
                times = given[flag, r["machine_id"]]
                later, earlier = [t for t in times if t >= r["ts"]], [t for t in times if t < r["ts"]]
                r[flag] = max(times[min(later) if later else max(earlier)]) if times else 0
        if r["availability_state"] is None:
            r["availability_state"] = ("rented" if r["rented"] == 1 else
                                       {(1, 0): "available", (0, 0): "unavailable"}.get((r["rentable"], r["rented"]), "unknown"))
        out.add(tuple(r[c] for c in SNAPSHOT_COLUMNS))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rebuild_equals_row_by_row_completion(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    sources = [ingest_jobs.run_import_legacy_history(spark, folder), offers_in(spark, folder),
               ingest_jobs.run_ingest_landed_polls(spark, folder)]
    rows = [r.asDict() for s in sources for r in s.select(*SNAPSHOT_COLUMNS).collect()]
    got = Counter(map(tuple, ingest_jobs.run_rebuild_offer_table(spark, folder).collect()))
    assert max(got.values()) == 1 and set(got) == completed(rows)


def test_rerun_leaves_the_same_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    paths = ingest_jobs.RebuildPaths.under(new_run_dir(spark, "rebuild-twice"))
    inputs = (read_legacy_export(spark, table_path(folder, "legacy_export")), offers_in(spark, folder),
              read_poll_responses(spark, table_path(folder, "poll_responses")))
    seen = []
    for _ in range(2):
        ingest_jobs.rebuild_offer_table(*inputs, paths)
        rejected = read_current(spark, paths.rejected_polls, ingest_jobs.REJECTED_POLLS)
        undated = read_current(spark, paths.quarantine, T.StructType([T.StructField("reason", T.StringType())]))
        seen.append([Counter(map(str, t.collect())) for t in (read_current(spark, paths.offers, SNAPSHOTS), rejected, undated)])
    assert seen[0] == seen[1]
    assert all(seen[0]), [len(rows) for rows in seen[0]]


def test_gaps_of_one_machine(spark):
    def row(minute, machine, verified):
        return tuple({"ts": dt.datetime(2025, 1, 1, 0, minute), "machine_id": machine, "verified": verified}.get(c) for c in SNAPSHOT_COLUMNS)
    rows = spark.createDataFrame([row(0, 1, 0), row(1, 1, None), row(2, 1, 1), row(2, 1, 0), row(3, 1, None), row(3, 0, None), row(4, 0, 1)], SNAPSHOTS)
    got = sorted((r.ts.minute, r.machine_id, r.verified, r.deverified) for r in complete_offers(rows).collect())
    assert got == [(0, 1, 0, 0), (1, 1, 1, 0), (2, 1, 0, 0), (2, 1, 1, 0), (3, 0, 0, 0), (3, 1, 1, 0), (4, 0, 1, 0)]
    assert complete_offers(rows.limit(0)).collect() == []


def test_failed_replacement_keeps_the_old_table(spark):
    table, schema = new_run_dir(spark, "versions"), T.StructType([T.StructField("n", T.LongType())])
    with pytest.raises(TableNotFoundError):
        read_current(spark, table, schema)
    replace_table(spark.range(3).toDF("n"), table)
    with pytest.raises(Exception, match="broken"):
        replace_table(spark.range(5).selectExpr("if(id < 4, id, raise_error('broken')) AS n"), table)
    assert read_current(spark, table, schema).count() == 3
    replace_table(spark.range(2).toDF("n"), table)
    assert read_current(spark, table, schema).count() == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_combined_polls(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    polls = defaultdict(list)
    for r in ingest_jobs.run_combine_states(spark, folder).collect():
        polls[r.file_name].append(r)
    order = {"available": 0, "rented": 1, "unavailable": 2}
    for rows in polls.values():
        rows.sort(key=lambda r: r.seq)
        assert [r.seq for r in rows] == list(range(len(rows)))
        keys = [(order.get(r.source_state, 3), r.line, r.position) for r in rows]
        assert keys == sorted(keys)
    ingested = ingest_jobs.run_ingest_landed_polls(spark, folder).select("file_name", "line", "position", "ts", "offer_id")
    got = Counter((r.file_name, r.line, r.position, r.ts, r.offer_id) for rows in polls.values() for r in rows)
    assert got == Counter(map(tuple, ingested.collect())) and got


def test_gaps_are_filled_without_rereading_a_machine_per_poll(spark):
    plan = nearest_flags(spark.createDataFrame([], SNAPSHOTS))._jdf.queryExecution().executedPlan().toString()
    assert "windowspecdefinition" in plan and "unboundedfollowing" not in plan
