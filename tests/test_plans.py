"""Plan shape: the enriched tables are single narrow stages without Python, and scans read only
the columns a query uses."""

from salesmart import runs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enriched_tables_have_no_shuffle_or_python(spark, tables):
    for fn in (runs.cafes_table, runs.menu_items_table, runs.orders_table, runs.order_items_table):
        plan = _plan(fn(spark, tables))
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, tables):
    df = runs.orders_table(spark, tables).where("order_hour = 7").select("id", "day_period")
    plan = _plan(df)
    assert "ReadSchema: struct<created_at:string,id:bigint>" in plan


def test_filters_reach_the_scan(spark, tables):
    df = runs.order_items_table(spark, tables).where("order_id = 100002")
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,100002)]" in _plan(df)


def test_reports_use_no_python_and_no_cross_joins(spark, tables):
    import inspect

    skip = {"land_json", "export_curated", "quarantine_order_rows", "unusable_responses_dead_letter", "sales_report_suite",
            "cafe_segments", "frequent_itemsets", "association_rules", "demand_forecast"}
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != runs.__name__ or name in skip:
            continue
        plan = _plan(fn(spark, tables))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, f"{name} uses {bad}"
