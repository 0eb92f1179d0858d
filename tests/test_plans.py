"""Plan properties that matter at scale: pruned scans, pushed filters,
broadcast lookups, partial aggregation and no Python in the marts."""

import pytest

from carelake import jobs
from tests.compare import plan_text

MART_JOBS = ["provider_summary", "providers_by_state", "providers_by_county",
             "providers_by_geography", "specialty_distribution", "provider_directory"]


@pytest.mark.parametrize("name", MART_JOBS)
def test_marts_run_without_python(spark, sf_small, name):
    plan = plan_text(getattr(jobs, f"{name}_job")(spark, sf_small))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_provider_scan_is_pruned_and_filtered(spark, sf_small):
    plan = plan_text(jobs.providers_by_state_job(spark, sf_small))
    assert "PushedFilters: [IsNotNull(npi), IsNotNull(practice_state), IsNotNull(practice_postal_code)]" in plan
    assert ("ReadSchema: struct<npi:bigint,entity_type_code:string,practice_state:string,"
            "practice_postal_code:string,taxonomy_code_1:string>") in plan


def test_directory_broadcasts_every_lookup(spark, sf_small):
    plan = plan_text(jobs.provider_directory_job(spark, sf_small))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "rangepartitioning(state" in plan


def test_primary_county_choice_is_a_partial_aggregate(spark, sf_small):
    plan = plan_text(jobs.stage_zip_county_job(spark, sf_small))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_distinct_counts_shuffle_on_key_and_value(spark, sf_small):
    plan = plan_text(jobs.providers_by_state_job(spark, sf_small))
    assert "Expand" in plan
    assert "hashpartitioning(state#" in plan
