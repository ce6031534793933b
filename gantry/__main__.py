"""Command line: ``python -m gantry <command> ...``.

  report NAME --data DIR --out DIR     write a standard text report; the job's parameters:
                                       --route ID,ID,... --day --monitor --start --end --n --target --seed
  daily --data DIR --out DIR           write all text reports of one day:
                                       --day --monitor --n --start HH:MM:SS --end HH:MM:SS --route ID,ID,...
  load --data DIR --database DB        load the folder's landed lines into DB.passages
  load-text --text DIR --database DB   load folders of raw text files, passages and registry, into DB
                                       and show how many lines of each file were loaded or rejected
  merge --data DIR --database DB       merge the folder's landed lines into DB.passages
  export --data DIR --out DIR          write all passages in one total order
  convert --passages-text DIR --cameras-text DIR --out DIR
                                       turn raw text into a data folder for the other commands
  live NAME --feed PATH --checkpoint DIR [--sink console|parquet --out DIR] [--rows N]
                                       run a live signal every 5 s until stopped; for a broker topic
                                       instead of landed files: --source kafka
                                       --option kafka.bootstrap.servers=HOST:PORT --option subscribe=TOPIC
"""

from __future__ import annotations

import argparse
import os

from gantry.session import build_session, work_dir


def start_live(spark, args):
    """Start the signal that the ``live`` command asks for; returns the running query."""
    from gantry.plans.live import start_signal
    from gantry.streaming.source import read_passage_stream

    options = dict(option.split("=", 1) for option in args.option)
    stream = read_passage_stream(spark, args.feed, args.source, **options)
    return start_signal(
        spark, args.name, stream, args.checkpoint, format=args.sink, path=args.out, num_rows=args.rows,
        history=args.data,
    )


def arguments(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="gantry")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report")
    rep.add_argument("name")
    for param in ("target", "seed"):
        rep.add_argument(f"--{param}", type=int)
    for p in (rep, sub.add_parser("daily")):
        p.add_argument("--data", required=True)
        p.add_argument("--out", required=True)
        for param in ("day", "monitor", "start", "end"):
            p.add_argument(f"--{param}")
        p.add_argument("--n", type=int)
        p.add_argument("--route", type=lambda ids: ids.split(","), help="checkpoint ids in order, with commas")
    for cmd in ("load", "merge"):
        p = sub.add_parser(cmd)
        p.add_argument("--data", required=True)
        p.add_argument("--database", required=True)
    text = sub.add_parser("load-text")
    text.add_argument("--text", required=True)
    text.add_argument("--database", required=True)
    exp = sub.add_parser("export")
    exp.add_argument("--data", required=True)
    exp.add_argument("--out", required=True)
    conv = sub.add_parser("convert")
    conv.add_argument("--passages-text", required=True)
    conv.add_argument("--cameras-text", required=True)
    conv.add_argument("--out", required=True)
    live = sub.add_parser("live")
    live.add_argument("name")
    live.add_argument("--feed", help="landed feed files")
    live.add_argument("--data", help="data folder with the stored passages that live_congestion_alerts compares with")
    live.add_argument("--source", default="parquet", help="format of the source: parquet, another file format, or kafka")
    live.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="an option of the source")
    live.add_argument("--rows", type=int, help="rows shown of each batch on the console")
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--sink", default="console")
    live.add_argument("--out")
    parser.add_argument("--cluster", action="store_true", help="use the large-cluster settings")
    args = parser.parse_args(argv)
    if args.command == "live" and args.source != "kafka" and not args.feed:
        parser.error("live needs --feed, or --source kafka")
    if args.command == "live" and args.name == "live_congestion_alerts" and not args.data:
        parser.error("live_congestion_alerts needs --data")
    return args


def main(argv=None) -> None:
    args = arguments(argv)
    spark = build_session(cluster=args.cluster)
    if args.command in ("report", "daily"):
        from gantry.plans.reports import daily_reports, write_standard_report

        names = ("route", "day", "monitor", "start", "end", "n", "target", "seed")
        params = {k: getattr(args, k) for k in names if getattr(args, k, None) is not None}
        if args.command == "daily":
            daily_reports(spark, args.data, out=args.out, **params)
            return
        for folder in write_standard_report(spark, args.name, args.data, args.out, **params):
            print(folder)
    elif args.command in ("load", "merge"):
        from gantry.plans import ingest
        from gantry.sources.tables import read_passage_lines

        lines = read_passage_lines(spark, args.data)
        quarantine = os.path.join(work_dir(spark), f"quarantine-{args.database}")
        job = ingest.load_lines if args.command == "load" else ingest.merge_lines
        job(spark, lines, args.database, quarantine)
    elif args.command == "load-text":
        from gantry.plans.ingest import load_text_files

        quarantine = os.path.join(work_dir(spark), f"quarantine-{args.database}")
        load_text_files(spark, args.text, args.database, quarantine).orderBy("file_name", "outcome").show(1000, False)
    elif args.command == "export":
        from gantry.operators.export import write_sorted_export
        from gantry.sources.tables import read_passages

        write_sorted_export(read_passages(spark, args.data), args.out)
    elif args.command == "convert":
        from gantry.plans.ingest import convert_text

        convert_text(spark, args.passages_text, args.cameras_text, args.out)
    elif args.command == "live":
        start_live(spark, args).awaitTermination()


if __name__ == "__main__":
    main()
