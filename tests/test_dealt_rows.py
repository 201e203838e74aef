"""Steps whose groups hardly repeat shuffle their rows before they total them."""

from __future__ import annotations

import pytest

from lakemart.plans import jobs


def below_lowest_total(df, key: str) -> str:
    """The step that feeds the lowest aggregate by ``key``, projections and filters aside."""
    lines = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    lowest = max(i for i, x in enumerate(lines) if "Aggregate(keys=[" in x and f"{key}#" in x.split("functions=")[0])
    return next(x for x in lines[lowest + 1:] if "Aggregate(" not in x and "Project" not in x and "Filter" not in x)


@pytest.mark.parametrize("job", [
    jobs.summary_change_audit,
    jobs.model_summary_totals,
    jobs.country_order_counts,
    jobs.duplicate_order_lines,
    jobs.sales_by_country_segment,
    jobs.detail_totals_by_customer,
    jobs.products_bought_together,
])
def test_rows_are_dealt_before_they_are_totalled(spark, odd, job):
    step = below_lowest_total(job(spark, odd), "order_id")
    assert "Exchange" in step and "REPARTITION_BY_COL" in step
