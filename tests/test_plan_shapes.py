"""Row-level plans never funnel their rows through one partition.

A single-partition step is allowed only directly over an aggregate (a table
whose size is bounded by its groups, such as one row per partition).
"""

from __future__ import annotations

import pytest

from cardiolens.plans import jobs

ROW_LEVEL = [
    "assign_patient_ids",
    "risk_progress",
    "benchmark_comparison",
    "patient_labels",
    "master_extract",
    "cross_filter_selection",
    "highlight_selection",
    "apply_filter_presets",
    "parse_raw_feed",
    "bmi_categories",
    "personal_health_summary",
]


def single_partition_children(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line and i + 1 < len(lines)]


@pytest.mark.parametrize("name", ROW_LEVEL)
def test_no_single_partition_over_rows(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for child in single_partition_children(plan):
        assert "HashAggregate" in child or "ObjectHashAggregate" in child, child
    assert "CartesianProduct" not in plan
