"""Each job against the plain SQL that states its result, run by DuckDB over
the same tables."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duck
from offerlens.plans import bidding_reports, history_reports, market_reports, snapshot_reports

MODULES = [bidding_reports, snapshot_reports, history_reports, market_reports]

CASES = sorted(
    ((mod, name[:-4].lower())
     for mod in MODULES for name in dir(mod)
     if name.endswith("_SQL") and not name.startswith("_")
     and hasattr(mod, "run_" + name[:-4].lower())),
    key=lambda case: case[1])


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_statement(spark, sf001, con, mod, name):
    actual = getattr(mod, "run_" + name)(spark, sf001).toPandas()
    expected = con.execute(getattr(mod, name.upper() + "_SQL")).df()
    assert len(expected) > 0 or name in ("market_snapshot",)
    assert_same_rows(actual, expected)


def test_reports_keep_contract_columns(spark, sf001):
    cols = snapshot_reports.run_latest_report(spark, sf001).columns
    assert cols[:3] == ["util_rank", "gpu_name", "gpus"] and len(cols) == 19


@pytest.fixture(scope="module")
def odd_con(data_root):
    import os
    return duck(os.path.join(data_root, "odd"))


@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_statement_on_odd_rows(spark, data_root, odd_con, mod, name):
    import os
    folder = os.path.join(data_root, "odd")
    actual = getattr(mod, "run_" + name)(spark, folder).toPandas()
    expected = odd_con.execute(getattr(mod, name.upper() + "_SQL")).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("chunk", [7, 1000])
def test_chunked_windows_match_sql_across_chunk_edges(spark, sf001, con, chunk):
    from offerlens.operators import intervals, lifecycle, pricing, quality
    from offerlens.sources import offers_in
    offers = offers_in(spark, sf001)
    cases = [(quality.late_rows(offers, chunk_rows=chunk), history_reports.LATE_ROWS_SQL),
             (intervals.state_intervals(offers, block_rows=chunk), history_reports.STATE_INTERVALS_SQL),
             (lifecycle.price_changes(offers, block_rows=chunk), history_reports.PRICE_CHANGES_SQL),
             (pricing.market_depth(offers, chunk_rows=chunk), market_reports.MARKET_DEPTH_SQL)]
    for df, sql in cases:
        assert_same_rows(df.toPandas(), con.execute(sql).df())
