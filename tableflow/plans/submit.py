"""Command line entry points, for ``python -m`` or ``spark-submit``.

    python -m tableflow.plans.submit count \\
        --questions /data/questions.parquet --answers /data/answers.parquet --out /data/outputs

    spark-submit --py-files tableflow.zip tableflow/plans/submit.py qa-etl \\
        --landed /data/landed_files.parquet --workdir /shared/qa_etl

    spark-submit --py-files tableflow.zip tableflow/plans/submit.py user-ingest \\
        --responses /data/responses.parquet --users /data/users.parquet --workdir /shared/users

The application owns its session; cluster settings (master, memory,
``spark.checkpoint.dir``) come from ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tableflow.plans.publish import count_job, qa_job
from tableflow.plans.users import run_user_ingest
from tableflow.sources.tables import LANDED_FILES_SCHEMA, RESPONSES_SCHEMA, USERS_SCHEMA


def main(argv: list[str] | None = None) -> None:
    """Run the job named on the command line with its own session."""
    parser = argparse.ArgumentParser(prog="tableflow")
    jobs = parser.add_subparsers(dest="job", required=True)
    count = jobs.add_parser("count", help="answers per question from loaded tables to CSV")
    count.add_argument("--questions", required=True)
    count.add_argument("--answers", required=True)
    count.add_argument("--out", required=True)
    etl = jobs.add_parser("qa-etl", help="landed files to the published outputs table")
    etl.add_argument("--landed", required=True)
    etl.add_argument("--workdir", required=True)
    ingest = jobs.add_parser("user-ingest", help="landed user bodies upserted into the users table")
    ingest.add_argument("--responses", required=True)
    ingest.add_argument("--users", required=True)
    ingest.add_argument("--workdir", required=True)
    ingest.add_argument("--staging", choices=["json", "csv"], default="json")
    args = parser.parse_args(argv)

    # A batch application: no web UI is started.
    spark = SparkSession.builder.appName(f"tableflow-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    try:
        if args.job == "count":
            count_job(spark, args.questions, args.answers, args.out)
        elif args.job == "qa-etl":
            landed = spark.read.schema(LANDED_FILES_SCHEMA).parquet(args.landed)
            qa_job(spark, landed, args.workdir).count()
        else:
            responses = spark.read.schema(RESPONSES_SCHEMA).parquet(args.responses)
            stored = spark.read.schema(USERS_SCHEMA).parquet(args.users)
            run_user_ingest(spark, responses, stored, args.workdir, staging=args.staging).count()
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
