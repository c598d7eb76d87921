"""Plan checks: no Python evaluation, pruned scans, one scan per sweep and profile."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidemill.operators import evaluation as ev
from tidemill.operators.profiling import feature_profile
from tidemill.plans import calls, order_mart
from tidemill.sources.tables import read_source


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_fact_table_scans_only_needed_columns(spark, sf0001):
    text = plan_text(order_mart.order_items_summary_query(spark, sf0001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert "struct<l_orderkey:bigint,l_extendedprice:decimal(12,2),l_discount:decimal(12,2)>" in " ".join(schemas)
    assert all("l_comment" not in s and "o_comment" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(l_orderkey)]" in text


def test_sweep_and_profile_scan_once(spark, sf0001):
    calls_df = read_source(spark, sf0001, "call_records")
    scores = calls_df.selectExpr("call_id", "label", "((call_id * 37) % 60 + 26 * label) / 100.0 AS score")
    sweep_plan = plan_text(ev.threshold_sweep(scores, ev.grid(10, 85, 5, 100)), "simple")
    assert sweep_plan.count("FileScan parquet") == 1
    assert "Window" not in sweep_plan and "Join" not in sweep_plan
    f = calls.overall_features(calls_df)
    profile_plan = plan_text(feature_profile(f.values()), "simple")
    assert profile_plan.count("FileScan parquet") == 2  # the calls and the feature names
    assert "BroadcastHashJoin" in profile_plan


def test_red_violations_reads_two_columns(spark, sf0001):
    from tidemill.plans.inspections import red_violations

    text = plan_text(red_violations(read_source(spark, sf0001, "inspection_rows")))
    assert "ReadSchema: struct<name:string,violation_type:string>" in text
    assert "PushedFilters: [IsNotNull(violation_type), EqualTo(violation_type,RED)]" in text
    assert "partial_count" in text
