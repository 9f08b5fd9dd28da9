"""Plan shape: parses split each line once, filters reach the scan."""

from __future__ import annotations

import pytest

from tessera.plans import current, graphs, libsvm, profiles, readlogs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,splits", [
    (readlogs.daily_active_readers, 1),
    (graphs.link_edges, 1),
    (libsvm.libsvm_points, 1),
    (profiles.profile_class_statistics, 2),
    (current.feature_summary_by_snapshot, 2),
])
def test_each_line_is_split_once(spark, sf0001, job, splits):
    # Key and value are split once each; a line table is split once.
    assert _plan(job(spark, sf0001)).count("split(") == splits


def test_snapshot_filter_reaches_scan(spark, sf0001):
    plan = _plan(profiles.profile_class_statistics(spark, sf0001))
    assert "PushedFilters: [IsNotNull(snapshot), EqualTo(snapshot,20260301)]" in plan
    assert "ReadSchema: struct<key:string,value:string,snapshot:string>" in plan


def test_first_contributions_read_the_links_once(spark, sf0001):
    contributions = graphs.rank_contributions_round(spark, sf0001)
    contributions.collect()
    final = _plan(contributions).split("Initial Plan")[0]
    assert final.count("FileScan") == 1
    assert final.count(" Exchange hashpartitioning(") - final.count("ReusedExchange") <= 3
