"""Jobs read the published clean sales while it matches the bill lines, with the same results."""

from __future__ import annotations

from hallmark.plans import common, inventory, sales
from hallmark.schemas import TABLES
from hallmark.sources import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_published_lines_spare_the_cleaning(spark, odd_root, tmp_path):
    for name in TABLES:
        read_table(spark, odd_root, name).write.parquet(f"{tmp_path}/{name}.parquet")
    root, jobs = str(tmp_path), (inventory.abc_classify, sales.weekday_revenue, sales.metal_mix)
    before = [sorted(job(spark, root).collect()) for job in jobs]
    assert "max_by" in plan(common.sales(spark, root))
    common.publish_sales(spark, root)
    assert "max_by" not in plan(common.sales(spark, root))
    assert common.sales(spark, root, ["sale_date", "metal"]).columns == ["line_id", "sale_date", "metal", "sale_month"]
    assert [sorted(job(spark, root).collect()) for job in jobs] == before
    read_table(spark, odd_root, "bill_lines").limit(1).write.mode("append").parquet(f"{root}/bill_lines.parquet")
    assert "max_by" in plan(common.sales(spark, root))
