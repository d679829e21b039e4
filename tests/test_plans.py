"""Plan shape: pruned scans, pushed filters, broadcast thresholds and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from optsense.plans import catalog


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_flagship_plan(spark, small_dir):
    plan = _plan(catalog.daily_sentiment(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("C_DELTA" not in line for line in schemas)
    assert "PushedFilters: [IsNotNull(QUOTE_DATE)" in plan


def test_no_python_in_any_sql_checked_query(spark, small_dir):
    for name in ("enrich_quotes", "daily_features", "describe_metrics", "phase_box_stats", "label_high_stress"):
        plan = _plan(getattr(catalog, name)(spark, small_dir))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name


def test_scale_settings():
    from optsense.session import scale_settings

    big = scale_settings(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) >= 16000
    assert int(big["spark.sql.shuffle.partitions"]) * 200 * 1024**2 >= 25 * 1024**4
    small = scale_settings(10 * 1024**2, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
