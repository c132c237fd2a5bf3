"""Physical plan shape of the scoring path: one scan, no shuffle, no Python, one parse."""

from __future__ import annotations

import re

import pytest

from tocoline.plans import archive, monitoring, reconcile, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_requests_are_one_narrow_stage(spark, small):
    plan = _plan(scoring.build_requests(spark, small))
    assert plan.count("FileScan parquet") == 1
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "EqualTo(topic,ctg.monitor.raw)" in plan


def test_each_message_is_parsed_once(spark, small):
    plan = _plan(scoring.build_requests(spark, small))
    assert plan.count("parseJson(") == 1
    assert plan.count("from_json(StructField(component") == 1


@pytest.mark.parametrize("job", [reconcile.unanswered_requests, reconcile.channel_answer_rate])
def test_components_are_parsed_once(spark, small, job):
    assert _plan(job(spark, small)).count("from_json(ArrayType") == 1


@pytest.mark.parametrize(
    "job", [scoring.explode_components, scoring.filter_complete, scoring.channel_pairs_fhr1]
)
def test_components_are_read_once_for_filters_too(spark, small, job):
    assert _plan(job(spark, small)).count("from_json(ArrayType") == 1


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(scoring.validate_messages(spark, small))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [
        monitoring.ingest_lag_percentiles,
        monitoring.late_messages,
        monitoring.device_completeness,
        monitoring.device_channel_coverage_daily,
        monitoring.channel_reading_gaps,
        monitoring.channel_signal_loss,
        monitoring.code_census,
        monitoring.reading_shape_census,
        monitoring.numeric_reading_stats,
        monitoring.reading_quantiles,
        monitoring.signal_coincidence,
        reconcile.unanswered_requests,
        reconcile.channel_answer_rate,
        reconcile.orphan_replies,
        reconcile.end_to_end_latency,
        archive.restart_loss_window,
    ],
)
def test_messages_are_parsed_before_anything_is_shuffled(spark, small, job, capsys):
    job(spark, small).explain("formatted")
    plan = capsys.readouterr().out
    shuffled = re.findall(r"\) Exchange.*?\nInput \[\d+\]: \[(.*?)\]", plan, re.S)
    assert shuffled
    assert not [s for s in shuffled if re.search(r"\b(value|value_text|body|component)#", s)]
