"""The command line lists jobs and refuses an incomplete live setup."""

import pytest

from ticksmith import cli


def test_lists_every_table_job(capsys):
    cli.main(["list"])
    names = capsys.readouterr().out.split()
    assert "batch.alert_feed" in names and "stream.stream_minute_bars" in names
    assert "batch.backfill_bars" not in names


def test_live_needs_a_store(capsys):
    with pytest.raises(SystemExit):
        cli.main(["live", "--servers", "b:9092", "--tick-archive", "a", "--bar-archive", "b", "--checkpoints", "c"])
    assert "needs --store" in capsys.readouterr().err


def test_job_writes_its_result(spark, data_root, scratch):
    cli.main(["job", "minute_bars", "--tables", f"{data_root}/sf0.001", "--out", f"{scratch}/bars"])
    assert spark.read.parquet(f"{scratch}/bars").count() > 0


def test_compact_moves_old_log_days_into_the_store(spark, scratch):
    import datetime

    from ticksmith.schemas import BAR_SCHEMA
    from ticksmith.sources import barstore as bs

    ws = datetime.datetime(2026, 4, 15, 2, 0)
    bars = spark.createDataFrame([("AAA", 1.0, 5, 1.0, 1.0, ws, ws + datetime.timedelta(minutes=1))], BAR_SCHEMA)
    bs.write_batch(bars, f"{scratch}/bars-live", 3)
    cli.main(["compact", "--store", f"{scratch}/bars", "--before", "2026-04-16"])
    assert bs.read_bars(spark, f"{scratch}/bars").count() == 1
