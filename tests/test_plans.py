"""Physical plans: no Python in the hot path, pruned scans, no cartesian joins."""

from __future__ import annotations

from bazaarflow.operators import reports
from bazaarflow.plans import jobs

from .conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_join_is_codegen_only_with_pruned_scans(spark, lakehouse):
    typed = jobs.silver.accepted_from_exports(spark, data_dir("sf0.01"), jobs.FACT_INPUTS)
    from bazaarflow.operators.star import build_fact_sales

    fact = build_fact_sales(
        typed["orders"], typed["order_items"], typed["products"], typed["customers"], typed["payments"], typed["addresses"]
    )
    text = plan_text(fact)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # Columns without a rule that the fact does not use are never read.
    for unused in ("DateOfBirth", "RegistrationDate", "PhoneNumber", "PinCode", "GiftCardAmount", "Product_Rating"):
        assert unused not in text, unused


def test_top_products_limit_runs_before_the_final_shuffle(spark):
    df = jobs.top_products_by_category(spark, data_dir("sf0.01"))
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_city_view_aggregates_before_the_join(spark, lakehouse):
    df = jobs.total_sales_by_city(spark, data_dir("sf0.01"), lakehouse)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Aggregate") >= 2


def test_repeated_orders_are_dealt_out_before_they_are_sorted(spark):
    rows = [("a", "x"), ("a", "x"), ("b", None), (None, "y")]
    one = reports.distinct_orders(spark.createDataFrame(rows, "OrderID string, CustomerID string"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    assert one.count() == 3
