"""Each job against its reference SQL (DuckDB), as multisets, on the small tables and on
the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from oracle import compare, duck
from tidemark.plans import dimensions, reporting
from tidemark.plans import reference_sql as ref

JOBS = {
    "company_history": dimensions.company_history,
    "license_history": dimensions.license_history,
    "curator_history": dimensions.curator_history,
    "form_line_history": dimensions.form_line_history,
    "current_versions": dimensions.current_versions,
    "dimension_as_of": dimensions.dimension_as_of,
    "scd2_new_keys": dimensions.scd2_new_keys,
    "scd2_changed_versions": dimensions.scd2_changed_versions,
    "scd2_initial_load": dimensions.scd2_initial_load,
    "category_intervals": dimensions.category_intervals,
    "vanished_keys": dimensions.vanished_keys,
    "snapshot_validation": dimensions.snapshot_validation,
    "dealer_only_exclusion": reporting.dealer_only_exclusion,
    "own_funds_series": reporting.own_funds_series,
    "minimum_funds_series": reporting.minimum_funds_series,
    "client_count_series": reporting.client_count_series,
    "own_funds_vs_prior": reporting.own_funds_vs_prior,
    "own_funds_vs_minimum": reporting.own_funds_vs_minimum,
    "clients_vs_prior": reporting.clients_vs_prior,
    "metric_pairs": reporting.metric_pairs,
    "enrich_attributes": reporting.enrich_attributes,
    "trigger_report": reporting.trigger_report,
    "threshold_what_if": reporting.threshold_what_if,
    "trigger_counts_by_department": reporting.trigger_counts_by_department,
    "tiered_threshold": reporting.tiered_threshold,
    "range_label": reporting.range_label,
    "trigger_flag": reporting.trigger_flag,
    "join_point_in_time": reporting.join_point_in_time,
    "join_point_in_time_left": reporting.join_point_in_time_left,
    "credit_org_sign": reporting.credit_org_sign,
}


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, folder, name):
    got, want, missing, extra = compare(JOBS[name](spark, folder), duck(folder), ref.QUERIES[name])
    assert (missing, extra) == ([], []), f"{name}: {got} rows against {want}"
