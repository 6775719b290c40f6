"""Command line: run one job over a folder of tables.

    python -m velocam detect --tables /data/tables --out /shared/enforcement
    spark-submit velocam/__main__.py backfill --tables ... --out ...

Jobs: detect, backfill, merge, load-vehicles, load-cameras, reset-store,
publish, and stream (the live job, on Kafka or on record folders).
"""

from __future__ import annotations

import argparse
import sys

from velocam.plans import jobs
from velocam.session import CLUSTER_CONF, build_session, read_table

BATCH_JOBS = {
    "detect": jobs.detect_violations_batch,
    "backfill": jobs.backfill_daily_from_files,
    "merge": jobs.merge_violation_batches,
    "load-vehicles": jobs.load_vehicle_registry,
    "load-cameras": jobs.load_camera_table,
    "reset-store": jobs.reset_daily_store,
    "publish": jobs.publish_camera_events,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="velocam", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(BATCH_JOBS) + ["stream"])
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet input tables")
    parser.add_argument("--out", required=True, help="folder for the job's output tables")
    parser.add_argument("--master", default=None, help="Spark master (omit under spark-submit)")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster settings")
    parser.add_argument("--kafka", default=None, help="bootstrap servers; stream reads Kafka topics")
    parser.add_argument("--records", default=None, help="stream reads <records>/<topic> folders instead")
    parser.add_argument("--state-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    spark = build_session(f"velocam-{args.job}", master=args.master, conf=CLUSTER_CONF if args.cluster else None)
    if args.job != "stream":
        out = BATCH_JOBS[args.job](spark, args.tables, out_dir=args.out)
        print(f"{args.job}: {out.count()} rows written under {args.out}")
        return 0

    from velocam.streaming import detection, sources

    delays = sources.feed_delays(read_table(spark, args.tables, "camera_feeds"))
    if args.kafka:
        reader = sources.kafka_record_reader(spark, {"kafka.bootstrap.servers": args.kafka})
    elif args.records:
        reader = sources.file_record_reader(spark, lambda topic: f"{args.records.rstrip('/')}/{topic}")
    else:
        parser.error("stream needs --kafka or --records")
    job = detection.EnforcementJob(
        spark,
        sources.record_streams(reader, delays),
        delays,
        read_table(spark, args.tables, "camera_sites"),
        detection.EnforcementPaths(args.out),
        state_partitions=args.state_partitions,
    ).start()
    job.run()
    return 0


if __name__ == "__main__":
    sys.exit(main())
