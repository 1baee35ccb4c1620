"""Plan checks: the large inputs that feed several branches of a job are
read once, inside the checkpoint of their aggregate, not again by the plan
the job returns."""

import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tifo.plans import crowd, matchday, matchstats


def physical_plan(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN SELECT * FROM plan_under_test").collect()[0][0]


@pytest.mark.parametrize("job, table", [
    (crowd.gate_flow_panel, "gate_counts"),
    (crowd.gate_flow_sarimax, "gate_counts"),
    (matchstats.classification_report, "matches"),
])
def test_large_input_is_not_scanned_again(spark, job, table):
    plan = physical_plan(spark, job(spark, tables("sf0.01")))
    assert f"{table}.parquet" not in plan


def test_readings_are_shuffled_once_for_sums_per_gate(spark):
    clean = crowd.clean_readings(spark, tables("sf0.01"), crowd.PANEL_COLUMNS, by=crowd.GATE)
    plan = physical_plan(spark, clean.groupBy("match_id", "venue_id", "gate_id", "zone").agg(F.sum("people")))
    assert plan.count("Exchange") == 1


def test_review_joins_gate_sums_without_a_row_per_slot(spark):
    joins = re.findall(r"Join \[[^\]]*\]", physical_plan(spark, matchday.review(spark, tables("sf0.01"))))
    assert any("zone" in keys for keys in joins) and not any("slot" in keys for keys in joins)
