"""Plan shape: filters and column pruning reach the scan; no Cartesian products; Python runs
only in the blocked vector scorer."""

import re

import pytest

from cartwheel.plans import audit, features, recommend
from tests.conftest import data_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_pruning_reach_the_scan(spark):
    plan = physical(audit.zero_price_events(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(price), EqualTo(price,0.0)]" in plan
    plan = physical(audit.category_coverage(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<category_code:string>"


@pytest.mark.parametrize("job", [
    audit.profile_event_log, audit.user_timeline, audit.price_histogram, features.user_features,
    features.smooth_product_rates, recommend.build_interaction_matrix, recommend.exclude_seen,
    recommend.hybrid_recommendations, recommend.similar_items_approx])
def test_no_cartesian_product(spark, job):
    plan = physical(job(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [features.user_features, recommend.build_interaction_matrix,
                                 audit.dedupe_events, audit.interaction_counts])
def test_no_python_in_relational_jobs(spark, job):
    plan = physical(job(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
