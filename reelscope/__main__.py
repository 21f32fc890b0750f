"""Command line: run a job over a folder of tables, or a daily load.

    python -m reelscope list
    python -m reelscope run word_cloud_short --tables /data/tables --output /serve/cloud
    python -m reelscope load-short --tables /data/tables --table short_reviews_by_day \\
        --location /warehouse/short [--run-date 2026-06-30] [--since-ms N] [--append]
    python -m reelscope load-long  --tables ... --table ... --location ...
    python -m reelscope backfill --tables /data/tables --location /warehouse/backfill \\
        --first 2026-06-02 --last 2026-07-01
    python -m reelscope catalog --tables /data/tables --merged /serve/catalog --genres /serve/genres
"""

from __future__ import annotations

import argparse
import inspect

from reelscope.jobs import JOBS
from reelscope.session import build_session
from reelscope.sources.tables import Tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reelscope")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True)
    run.add_argument("--output", help="Parquet folder to replace; print a sample without it")
    run.add_argument("--run-date")
    for name in ("load-short", "load-long"):
        c = sub.add_parser(name)
        c.add_argument("--tables", required=True)
        c.add_argument("--table", required=True)
        c.add_argument("--location", required=True)
        c.add_argument("--run-date")
        c.add_argument("--since-ms", type=int)
        c.add_argument("--until-ms", type=int)
        c.add_argument("--append", action="store_true")
    b = sub.add_parser("backfill")
    b.add_argument("--tables", required=True)
    b.add_argument("--location", required=True)
    b.add_argument("--first", required=True)
    b.add_argument("--last", required=True)
    b.add_argument("--days-per-job", type=int, default=7)
    c = sub.add_parser("catalog")
    c.add_argument("--tables", required=True)
    c.add_argument("--merged", required=True)
    c.add_argument("--genres", required=True)
    c.add_argument("--run-date")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    if args.cmd == "list":
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session()
    from reelscope.plans import catalog, reviews

    if args.cmd == "run":
        fn = JOBS[args.job]
        kwargs = {"run_date": args.run_date} if args.run_date and \
            "run_date" in inspect.signature(fn).parameters else {}
        df = fn(spark, args.tables, **kwargs)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(20, truncate=60)
    elif args.cmd in ("load-short", "load-long"):
        t = Tables(spark, args.tables)
        mode = "append" if args.append else "overwrite"
        if args.cmd == "load-short":
            reviews.load_short_reviews(spark, t.short_reviews, args.table, args.location,
                                       args.run_date, args.since_ms, args.until_ms, mode)
        else:
            reviews.load_long_reviews(spark, t.review_summaries, t.review_bodies, args.table,
                                      args.location, args.run_date, args.since_ms, args.until_ms,
                                      mode)
    elif args.cmd == "backfill":
        t = Tables(spark, args.tables)
        days = reviews.run_review_backfill(spark, t.review_summaries, t.review_bodies,
                                           t.short_reviews, args.location, args.first, args.last,
                                           args.days_per_job)
        print(f"wrote {len(days)} days")
    elif args.cmd == "catalog":
        catalog.run_catalog_jobs(spark, args.tables, args.merged, args.genres, args.run_date)


if __name__ == "__main__":
    main()
