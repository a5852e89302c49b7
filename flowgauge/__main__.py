"""Command line: run a flowgauge job over a folder of capture tables.

    python -m flowgauge score     --tables DIR --out DIR   # scorecard CSV, summary and grades printed
    python -m flowgauge validate  --tables DIR --out DIR   # long validation report (Parquet)
    python -m flowgauge benchmark --tables DIR --out DIR   # cross-validation, validation and test tables
    python -m flowgauge job NAME  --tables DIR --out DIR   # any job of plans.quality / plans.detection
"""

from __future__ import annotations

import argparse
import os

from flowgauge.plans import detection, quality
from flowgauge.session import build_session
from flowgauge.sources.sinks import write_report, write_scorecard


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowgauge")
    parser.add_argument("command", choices=["score", "validate", "benchmark", "job"])
    parser.add_argument("name", nargs="?", help="job name for the 'job' command")
    parser.add_argument("--tables", required=True, help="folder holding the capture tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None, help="Spark master (default: spark-submit's)")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "score":
        write_scorecard(quality.score_captures(spark, args.tables), os.path.join(args.out, "scorecard"))
        quality.score_summary(spark, args.tables).show(truncate=False)
        quality.grade_distribution(spark, args.tables).show(truncate=False)
    elif args.command == "validate":
        write_report(quality.validate_captures(spark, args.tables), os.path.join(args.out, "validation"))
    elif args.command == "benchmark":
        detection.run_detection_benchmark(spark, args.tables, args.out)
    else:
        job = getattr(quality, args.name or "", None) or getattr(detection, args.name or "", None)
        if job is None:
            parser.error(f"unknown job {args.name!r}")
        job(spark, args.tables).write.mode("overwrite").parquet(os.path.join(args.out, args.name))


if __name__ == "__main__":
    main()
