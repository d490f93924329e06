"""Physical plans: filters reach the scan, work stays in the JVM, aggregations are partial."""

from __future__ import annotations

from conftest import data_dir, plan_text
from recengine.plans import queries


def test_category_filter_is_pushed_to_the_dimension_scan(spark):
    plan = plan_text(queries.recommendations_in_category(spark, data_dir("sf0.01")))
    assert "EqualTo(category,home/kitchen)" in plan


def test_parsing_runs_without_python(spark):
    folder = data_dir("sf0.01")
    for name in ("parse_rating_lines", "quarantine_rating_lines", "rating_file_quality_report", "random_split"):
        plan = plan_text(getattr(queries, name)(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "ReadSchema: struct<" in plan


def test_scans_read_only_the_needed_columns(spark):
    plan = plan_text(queries.parse_rating_lines(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<line:string>" in plan


def test_summaries_aggregate_before_shuffling(spark):
    plan = plan_text(queries.category_rating_summary(spark, data_dir("sf0.01")))
    assert plan.count("partial_") >= 3


def test_export_read_prunes_other_category_folders(spark):
    plan = plan_text(queries.read_category_export(spark, data_dir("sf0.001")))
    assert "PartitionFilters: [isnotnull(category_key" in plan and "(category_key" in plan
