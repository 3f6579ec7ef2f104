"""Command line.

    python -m telemetry_lake ingest --lake ROOT (--brokers HOST:PORT | --frames PATH) [--once]
                                    [--max-messages N | --max-files N] [--every INTERVAL] [--by-date]
    python -m telemetry_lake replay TOPIC PARTITION FIRST END (--brokers HOST:PORT | --frames PATH) [--show N]
    python -m telemetry_lake job NAME TABLES_DIR [--out PATH] [--show N]
    python -m telemetry_lake jobs

``ingest`` runs the five feed landings in one session until one of them stops or
fails (``--once`` drains the available input and exits). Micro-batches can be limited in
size and started at an interval; ``--by-date`` lays the tables out by event date. ``replay``
shows the messages of one topic partition between two offsets. ``job`` runs a named job
over a folder of tables and writes the result as Parquet (``--out``) or prints rows.
"""

from __future__ import annotations

import argparse
import sys

from telemetry_lake.session import build_session


def _jobs():
    from telemetry_lake.plans import analytics, areas, lake, landing, quality, state, streams, tracks, wire
    out = {}
    for module in (analytics, areas, lake, landing, quality, state, streams, tracks, wire):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_") \
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir"):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="telemetry_lake")
    sub = p.add_subparsers(dest="cmd", required=True)
    ing = sub.add_parser("ingest", help="land the five feeds into a lake")
    ing.add_argument("--lake", required=True)
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--brokers")
    src.add_argument("--frames")
    ing.add_argument("--once", action="store_true")
    ing.add_argument("--quarantine", action="store_true")
    ing.add_argument("--max-messages", type=int)
    ing.add_argument("--max-files", type=int)
    ing.add_argument("--every", help="interval between micro-batches, such as '30 seconds'")
    ing.add_argument("--by-date", action="store_true")
    rep = sub.add_parser("replay", help="show messages of one topic partition")
    rep.add_argument("topic")
    for name in ("partition", "first", "end"):
        rep.add_argument(name, type=int)
    src = rep.add_mutually_exclusive_group(required=True)
    src.add_argument("--brokers")
    src.add_argument("--frames")
    rep.add_argument("--show", type=int, default=20)
    job = sub.add_parser("job", help="run a named job over a folder of tables")
    job.add_argument("name")
    job.add_argument("tables_dir")
    job.add_argument("--out")
    job.add_argument("--show", type=int, default=20)
    sub.add_parser("jobs", help="list job names")
    args = p.parse_args(argv)

    if args.cmd == "jobs":
        print("\n".join(sorted(_jobs())))
        return 0
    spark = build_session()
    if args.cmd == "ingest":
        from telemetry_lake.feeds import FEEDS
        from telemetry_lake.sources.lake import LakeLayout
        from telemetry_lake.sources.messages import MessageSource
        from telemetry_lake.streaming.landing import ONE_SHOT, drain, start_ingest, supervise
        source = MessageSource(path=args.frames, brokers=args.brokers, max_files_per_trigger=args.max_files,
                               max_messages_per_trigger=args.max_messages)
        trigger = ONE_SHOT if args.once else {"processingTime": args.every} if args.every else None
        queries = start_ingest(spark, source, LakeLayout(args.lake), FEEDS, trigger, args.quarantine, args.by_date)
        drain(queries) if args.once else supervise(queries)
        return 0
    if args.cmd == "replay":
        from telemetry_lake.operators.wire import replay
        from telemetry_lake.sources.messages import MessageSource
        source = MessageSource(path=args.frames, brokers=args.brokers)
        replay(source.read_range(spark, args.topic, args.partition, args.first, args.end), args.topic).show(args.show, truncate=False)
        return 0
    fn = _jobs().get(args.name)
    if fn is None:
        print(f"unknown job {args.name!r}; see 'jobs'", file=sys.stderr)
        return 2
    df = fn(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
