"""Each plan against its DuckDB statement of the same result, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from snapdelta.plans import  series
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    ("canonical_snapshots", series.canonical_snapshots, series.CANONICAL_SNAPSHOTS_SQL),
    ("counter_diffs", series.counter_diffs, series.COUNTER_DIFFS_SQL),
    ("gap_aware_diff", series.gap_aware_diff, series.GAP_AWARE_DIFF_SQL),
    ("retire_old_snapshots", series.retire_old_snapshots, series.RETIRE_OLD_SNAPSHOTS_SQL),
    ("surge_history", series.surge_history, series.SURGE_HISTORY_SQL),
    ("calendar_day_diff", series.calendar_day_diff, series.CALENDAR_DAY_DIFF_SQL),
    ("diff_anomalies", series.diff_anomalies, series.DIFF_ANOMALIES_SQL),
    ("history_slice", series.history_slice, series.HISTORY_SLICE_SQL),
    ("video_trend", series.video_trend, series.VIDEO_TREND_SQL),
    ("load_reconciliation", series.load_reconciliation, series.LOAD_RECONCILIATION_SQL),
    ("lenient_snapshots", series.lenient_snapshots, series.LENIENT_SNAPSHOTS_SQL),
    ("coverage_check", series.coverage_check, series.COVERAGE_CHECK_SQL),
    ("period_gains", series.period_gains, series.PERIOD_GAINS_SQL),
    ("baseline_increase", series.baseline_increase, series.BASELINE_INCREASE_SQL),
    ("last_complete_month", series.last_complete_month, series.LAST_COMPLETE_MONTH_SQL),
    ("monthly_gains", series.monthly_gains, series.MONTHLY_GAINS_SQL),
    ("recent_growth", series.recent_growth, series.RECENT_GROWTH_SQL),
    ("period_rollup", series.period_rollup, series.PERIOD_ROLLUP_SQL),
    ("interpolate_gaps", series.interpolate_gaps, series.INTERPOLATE_GAPS_SQL),
]


SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_matches_sql(spark, scale, name, plan, sql):
    root = data_dir(scale)
    assert_same(plan(spark, root), duck(root), sql)
