"""Reports published together from shared, co-partitioned current facts equal the reports run
one by one, and their order/line joins need no further shuffle."""

import re

import pytest

from compare import same_rows
from salesmart import runs
from salesmart.jobs import REPORTS, publish_reports, shared_current_facts


def test_published_reports_equal_single_runs(spark, tables, tmp_path):
    names = ["basket_stats_per_cafe", "daily_cafe_revenue", "order_total_mismatch", "enriched_order_lines", "top_cafes_by_revenue"]
    out = publish_reports(spark, tables, str(tmp_path / "reports"), names)
    counts = {r.report: r.row_count for r in out.collect()}
    for name in names:
        published = spark.read.parquet(str(tmp_path / "reports" / name))
        single = getattr(runs, name)(spark, tables)
        assert counts[name] == single.count()
        assert same_rows([tuple(r) for r in published.select(*single.columns).collect()], [tuple(r) for r in single.collect()])


def test_shared_facts_join_without_a_new_shuffle(spark, tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orders, lines, menu, cafes = shared_current_facts(spark, tables)
        plan = REPORTS["basket_stats_per_cafe"](orders, lines, menu, cafes)._jdf.queryExecution().executedPlan().toString()
        # the per-order line summary reuses the lines' order_id partitioning and the join reuses
        # both sides' partitioning: the only exchange left is the final per-café aggregate
        assert "SortMergeJoin" in plan
        assert len(re.findall(r"Exchange hashpartitioning\((id|_oid|order_id)#", plan.split("InMemoryRelation")[0])) == 0
        orders.unpersist()
        lines.unpersist()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_orders_are_enriched_once_for_all_reports(spark, tables):
    orders, lines, menu, cafes = shared_current_facts(spark, tables)
    try:
        assert orders.schema["created_at"].dataType.typeName() == "timestamp"
        plan = REPORTS["hourly_order_counts"](orders, lines, menu, cafes)._jdf.queryExecution().optimizedPlan().toString()
        assert not re.search("regexp_replace|date_format", plan.split("InMemoryRelation")[0])
    finally:
        orders.unpersist()
        lines.unpersist()


def test_unknown_report_is_refused(spark, tables, tmp_path):
    with pytest.raises(ValueError):
        publish_reports(spark, tables, str(tmp_path / "r"), ["no_such_report"])
