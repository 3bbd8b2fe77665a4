"""Physical-plan properties the jobs rely on at scale."""

import re

from ticksmith.plans import batch


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_each_payload_is_parsed_once(spark, data_root, capsys):
    plan = _plan(batch.minute_bars(spark, f"{data_root}/sf0.001"), capsys)
    assert plan.count("from_json(") == 1
    assert "Generate inline(transform(array(from_json(" in plan


def test_bars_combine_in_each_task_before_the_shuffle(spark, data_root, capsys):
    plan = _plan(batch.minute_bars(spark, f"{data_root}/sf0.001"), capsys)
    assert "partial_sum(volume" in plan and "partial_max(price" in plan


def test_alert_feed_is_one_scan_one_aggregation_one_window(spark, data_root, capsys):
    plan = _plan(batch.alert_feed(spark, f"{data_root}/sf0.001"), capsys)
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert len(re.findall(r"\bWindow \[", plan)) == 1
    assert re.search(r"hashpartitioning\(symbol#\d+, _bucket#\d+L?", plan)
    assert "Union" not in plan


def test_stored_range_reads_push_bounds_to_the_scan(spark, data_root, capsys):
    plan = _plan(batch.stored_lookback_bars(spark, f"{data_root}/sf0.001"), capsys)
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan


def test_stream_alert_feed_reads_its_source_once(spark, data_root, capsys):
    from ticksmith.sources.files import table_record_stream
    from ticksmith.streaming import bars as sb

    plan = _plan(sb.alert_stream(table_record_stream(spark, f"{data_root}/sf0.001")), capsys)
    assert plan.count("StreamingRelation") == 1
    assert "Union" not in plan
