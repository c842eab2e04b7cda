"""Physical plans stay JVM-side and join on keys; results do not depend on partitioning."""

import os

import pytest

from brasa import entrypoints

PURE_JOBS = [
    "silver_cash_flow", "cash_movements", "income_statement", "dim_cash_calendar", "cleanse_required_ledger",
    "cash_movements_preview", "finance_contract_check", "silver_customer", "silver_lead", "silver_interaction",
    "silver_campaign", "silver_ad", "silver_email_blast", "campaign_performance", "conversion_funnel",
    "customer_profile", "role_masked_view", "approx_leads_per_campaign", "constraint_audit", "hr_value_typing",
    "silver_site", "silver_role", "silver_department", "silver_employee", "silver_absence", "dim_site",
    "dim_department", "dim_role", "fact_workforce_monthly", "staff_tax_id_masking",
]
FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", PURE_JOBS)
def test_plan_has_no_python_or_cartesian_nodes(spark, data_root, name):
    df = getattr(entrypoints, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plan contains {node}"


@pytest.mark.parametrize("name", ["income_statement", "conversion_funnel", "headcount_monthly", "constraint_audit"])
def test_result_does_not_depend_on_partitioning(spark, data_root, name):
    source = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in getattr(entrypoints, name)(spark, source).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("job", ["silver_interaction", "approx_leads_per_campaign", "cash_movements", "income_statement", "cleanse_required_ledger"])
def test_repeats_are_removed_without_sorting(spark, data_root, job):
    plan = getattr(entrypoints, job)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan
