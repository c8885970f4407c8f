"""Cylinder-oil jobs compared with their reference statements at sf0.01."""

import pytest

from compare import duck_connection
from tidewater.plans import cylinder_oil as co

CASES = {
    "noon_report_extract": co.run_noon_report_extract,
    "vessel_directory": co.run_vessel_directory,
    "propelling_hours_full": co.run_propelling_hours_full,
    "propelling_hours_restate": co.run_propelling_hours_restate,
    "propelling_hours_true_total": co.run_propelling_hours_true_total,
    "propelling_hours_rerun": co.run_propelling_hours_rerun,
    "cutoff_lost_reports": co.run_cutoff_lost_reports,
    "lag_scope_discrepancy": co.run_lag_scope_discrepancy,
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


def test_true_total_law(spark, sf001):
    full = co.run_propelling_hours_full(spark, sf001).where("reporttime is not null")
    true = co.run_propelling_hours_true_total(spark, sf001)
    assert full.exceptAll(true).count() == 0
    assert true.exceptAll(full).count() == 0
