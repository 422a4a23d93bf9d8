"""Command-line runner for the jobs, for use with spark-submit.

    python -m tillroll report events.run_event_counters --tables DIR [--out PATH --format csv]
    python -m tillroll refresh --tables DIR --warehouse DIR [--incremental] [--gate report]
    python -m tillroll route --landing DIR --out DIR
    python -m tillroll live --servers HOST:PORT --topic LogEvents --out DIR --checkpoint DIR

``report`` takes any ``run_<name>`` function of a module in ``tillroll.plans``
(``module.function``) and shows or exports its result.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report over a folder of tables")
    rep.add_argument("name", help="module.function under tillroll.plans, e.g. events.run_event_counters")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out")
    rep.add_argument("--format", default="csv", choices=["csv", "json", "parquet"])
    ref = sub.add_parser("refresh", help="refresh the warehouse models")
    ref.add_argument("--tables", required=True)
    ref.add_argument("--warehouse", required=True)
    ref.add_argument("--incremental", action="store_true")
    ref.add_argument("--gate", default="enforce", choices=["enforce", "report"])
    route = sub.add_parser("route", help="route a landed JSON folder into the five tables")
    route.add_argument("--landing", required=True)
    route.add_argument("--out", required=True)
    live = sub.add_parser("live", help="start the live queries on the event topic")
    live.add_argument("--servers", required=True)
    live.add_argument("--topic", default="LogEvents")
    live.add_argument("--out", required=True)
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--interval", default="10 seconds")
    args = parser.parse_args(argv)

    from tillroll.session import build_session
    spark = build_session("tillroll")
    if args.command == "report":
        module, func = args.name.rsplit(".", 1)
        if not func.startswith("run_"):
            parser.error("the report name must end in a run_<name> function")
        run = getattr(importlib.import_module(f"tillroll.plans.{module}"), func)
        result = run(spark, args.tables)
        if args.out:
            from tillroll.sources.sinks import export_report
            export_report(result, args.out, fmt=args.format)
        else:
            result.show(50, truncate=False)
    elif args.command == "refresh":
        from tillroll.plans.warehouse import refresh_warehouse
        refresh_warehouse(spark, args.tables, args.warehouse, gate=args.gate,
                          full=not args.incremental)
    elif args.command == "route":
        from tillroll.plans.ingest import route_landed_events
        route_landed_events(spark, args.landing, args.out).show(truncate=False)
    elif args.command == "live":
        from tillroll.sources.events import read_event_topic
        from tillroll.streaming.live import start_live_queries
        queries = start_live_queries(read_event_topic(spark, args.servers, args.topic),
                                     args.out, args.checkpoint, interval=args.interval)
        for q in queries.values():
            q.awaitTermination()


if __name__ == "__main__":
    main()
