"""Command line: run a named batch job, or start the live job on a bus topic.

    spark-submit --py-files ticksmith.zip ticksmith/cli.py job alert_feed --tables /data/ticks --out /data/out/alerts
    spark-submit --py-files ticksmith.zip ticksmith/cli.py live --servers broker:9092 --topic stock-ticks \\
        --store /shared/bars --alerts /shared/alerts --tick-archive /shared/raw \\
        --bar-archive /shared/aggregated --checkpoints /shared/checkpoints/live

Connection settings for a database store are read from the environment
variables named by ``--jdbc-url-env`` and ``--jdbc-user-env`` /
``--jdbc-password-env``, never from the command line or the code.
"""

from __future__ import annotations

import argparse
import os
import sys


def _job_names() -> list[str]:
    """Every public function of the job modules taking ``(spark, base_dir)``."""
    import inspect

    from ticksmith.plans import batch, stream

    names = []
    for module in (batch, stream):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                names.append(f"{module.__name__.rsplit('.', 1)[-1]}.{name}")
    return sorted(names)


def _resolve(name: str):
    from ticksmith.plans import batch, stream

    module, _, fn = name.rpartition(".")
    mod = {"batch": batch, "stream": stream, "": batch}[module]
    return getattr(mod, fn)


def run_job(args) -> None:
    from ticksmith.session import build_session

    spark = build_session(app=f"ticksmith-{args.name}", checkpoint_dir=args.checkpoint_dir)
    result = _resolve(args.name)(spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by.split(","))
    writer.parquet(args.out)


def run_live(args) -> None:
    from ticksmith.session import build_session
    from ticksmith.sources.bus import read_bus_stream
    from ticksmith.streaming import live

    spark = build_session(app="ticksmith-live", checkpoint_dir=args.checkpoint_dir)
    records = read_bus_stream(
        spark,
        args.servers,
        args.topic,
        starting_offsets=args.starting_offsets,
        max_offsets_per_trigger=args.max_offsets_per_trigger,
    )
    if args.jdbc_url_env:
        props = {"driver": args.jdbc_driver}
        if args.jdbc_user_env:
            props["user"] = os.environ[args.jdbc_user_env]
        if args.jdbc_password_env:
            props["password"] = os.environ[args.jdbc_password_env]
        tables = live.JdbcTables(os.environ[args.jdbc_url_env], props)
    else:
        tables = live.ParquetTables(args.store, args.alerts)
    trigger = {"processingTime": args.trigger}
    queries = live.start_live_job(
        records, tables, args.tick_archive, args.bar_archive, args.checkpoints, trigger,
        sessions_only=args.sessions_only, mode=args.mode, preview=args.preview,
    )
    live.await_any_then_stop(spark, queries)


def run_compact(args) -> None:
    import datetime

    from ticksmith.session import build_session
    from ticksmith.sources import barstore as bs

    spark = build_session(app="ticksmith-compact", checkpoint_dir=args.checkpoint_dir)
    bs.compact_log(spark, args.store, args.live_log or f"{args.store.rstrip('/')}-live",
                   datetime.date.fromisoformat(args.before))


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="ticksmith")
    sub = p.add_subparsers(dest="command", required=True)

    j = sub.add_parser("job", help="run a named batch or replay job and write its result as Parquet")
    j.add_argument("name", help="job name, e.g. alert_feed or stream.stream_minute_bars")
    j.add_argument("--tables", required=True, help="folder holding tick_records, tick_lines, bar_history")
    j.add_argument("--out", required=True, help="output folder")
    j.add_argument("--partition-by", default=None, help="comma-separated partition columns")
    j.set_defaults(func=run_job)

    lv = sub.add_parser("live", help="start the live job on a bus topic")
    lv.add_argument("--servers", required=True)
    lv.add_argument("--topic", default="stock-ticks")
    lv.add_argument("--starting-offsets", default="latest")
    lv.add_argument("--max-offsets-per-trigger", type=int, default=None)
    lv.add_argument("--store", help="bar store folder (Parquet)")
    lv.add_argument("--alerts", help="alert table folder (Parquet)")
    lv.add_argument("--jdbc-url-env", default=None, help="environment variable holding the JDBC URL")
    lv.add_argument("--jdbc-user-env", default=None)
    lv.add_argument("--jdbc-password-env", default=None)
    lv.add_argument("--jdbc-driver", default="org.postgresql.Driver")
    lv.add_argument("--tick-archive", required=True)
    lv.add_argument("--bar-archive", required=True)
    lv.add_argument("--checkpoints", required=True, help="shared folder for the three checkpoints")
    lv.add_argument("--trigger", default="1 minute")
    lv.add_argument("--mode", choices=["per_bar", "anchored"], default="per_bar")
    lv.add_argument("--preview", action="store_true", help="print each batch's bars and alerts")
    lv.add_argument("--sessions-only", action="store_true", help="bars and alerts of in-session ticks only")
    lv.set_defaults(func=run_live)

    sub.add_parser("list", help="list job names").set_defaults(func=lambda a: print("\n".join(_job_names())))

    c = sub.add_parser("compact", help="put the live log's bars of the days before a date into the bar store")
    c.add_argument("--store", required=True)
    c.add_argument("--live-log", default=None, help="default: <store>-live")
    c.add_argument("--before", required=True, help="first day to keep in the log only, YYYY-MM-DD")
    c.set_defaults(func=run_compact)

    for parser in (j, lv, c):
        parser.add_argument("--checkpoint-dir", default=None,
                            help="shared folder used when the cluster names no spark.checkpoint.dir")

    args = p.parse_args(argv)
    if args.command == "live" and not args.jdbc_url_env and not (args.store and args.alerts):
        p.error("live needs --store and --alerts, or --jdbc-url-env")
    args.func(args)


if __name__ == "__main__":
    main(sys.argv[1:])
