"""Command line: run one job on a corpus folder and write or show its result.

    python -m review_insights list
    python -m review_insights load /data/department-files /data/corpus
    python -m review_insights run complaint_alternatives /data/corpus --out /data/out/alternatives
    python -m review_insights stream reviewer_trust /data/landing /data/state --out /data/out/trust

``load`` turns a folder of published review and product files into a corpus folder.
``run`` takes any job of ``review_insights.plans.jobs``; ``stream`` runs one of
the incremental jobs over the files that have landed so far and resumes from
the state folder on the next call. Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from review_insights.plans import jobs
from review_insights.session import build_session
from review_insights.sources.ingest import load_department_files
from review_insights.streaming import jobs as streams

STREAMS = {
    "dataset_profile": streams.dataset_profile_stream,
    "reviewer_trust": streams.reviewer_trust_stream,
    "monthly_product_reviews": streams.monthly_product_reviews_stream,
    "raw_feed_ingest": streams.raw_feed_stream,
}


def batch_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def _emit(df, out: str | None, fmt: str, rows: int) -> None:
    if out is None:
        df.show(rows, truncate=80)
    elif fmt == "csv":
        df.write.option("header", "true").csv(out)
    else:
        df.write.parquet(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="review_insights")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, help="default: Spark's own setting")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    load = sub.add_parser("load")
    load.add_argument("files_dir")
    load.add_argument("corpus_dir")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(batch_jobs()))
    run.add_argument("data_dir")
    stream = sub.add_parser("stream")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("source_dir")
    stream.add_argument("state_dir")
    for p in (run, stream):
        p.add_argument("--out")
        p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        p.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(batch_jobs()):
            print(name)
        for name in sorted(STREAMS):
            print(f"stream {name}")
        return
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.command == "load":
        load_department_files(spark, args.files_dir, args.corpus_dir)
        return
    if args.command == "run":
        df = batch_jobs()[args.job](spark, args.data_dir)
    else:
        df = STREAMS[args.job](spark, args.source_dir, args.state_dir)
    _emit(df, args.out, args.format, args.rows)


if __name__ == "__main__":
    main()
