"""Noon-report reports and audits against their reference statements."""

import os

import pytest
from pyspark.sql import functions as F

from compare import duck_connection
from tidewater.plans import reports as rp

CASES = {
    "daily_reporting_vessels": rp.run_daily_reporting_vessels,
    "propelling_share_monthly": rp.run_propelling_share_monthly,
    "engine_output_daily": rp.run_engine_output_daily,
    "daily_propelling_hours": rp.run_daily_propelling_hours,
    "monthly_propelling_hours": rp.run_monthly_propelling_hours,
    "vessel_hours_leaderboard": rp.run_vessel_hours_leaderboard,
    "propelling_hours_by_vessel_kind": rp.run_propelling_hours_by_vessel_kind,
    "cylinder_oil_consumed": rp.run_cylinder_oil_consumed,
    "feed_rate_peer_comparison": rp.run_feed_rate_peer_comparison,
    "spantype_transitions": rp.run_spantype_transitions,
    "feed_rate_coverage": rp.run_feed_rate_coverage,
    "feed_rate_near_miss": rp.run_feed_rate_near_miss,
    "engine_fanout_audit": rp.run_engine_fanout_audit,
    "unknown_code_audit": rp.run_unknown_code_audit,
    "unregistered_reporting_vessels": rp.run_unregistered_reporting_vessels,
    "report_gap_per_vessel": rp.run_report_gap_per_vessel,
    "duplicate_submissions": rp.run_duplicate_submissions,
    "noon_report_validation": rp.run_noon_report_validation,
    "noon_report_dedup": rp.run_noon_report_dedup,
    "late_report_audit": rp.run_late_report_audit,
    "report_source_reconciliation": rp.run_report_source_reconciliation,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck_connection(root)


def test_approx_vessels_within_five_percent(spark, sf001):
    approx = {r.report_date: r.vessels_approx for r in rp.run_approx_daily_reporting_vessels(spark, sf001).collect()}
    exact = rp.run_daily_reporting_vessels(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in exact:
        assert abs(approx[r.report_date] - r.vessels) <= 0.05 * r.vessels
