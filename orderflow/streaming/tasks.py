"""Entry points for a scheduler: one per task, each processing its backlog and stopping.

A job runs ``bronze_ingest``, then ``silver_refine``, then ``gold_aggregate``; each task
runs only after its upstream succeeded. Every attempt resumes from the checkpoints under
``root``, so a retried attempt after a failure repeats nothing that was committed, and a
failed attempt's partial output is never visible (file-sink commit logs and keyed-table
batch folders only become visible on commit).

    python -m orderflow.streaming.tasks bronze_ingest --landing <path> --root <path>
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from orderflow.streaming.control import AVAILABLE_NOW
from orderflow.streaming.pipeline import Medallion, MedallionPaths

TASKS = ("bronze_ingest", "silver_refine", "gold_aggregate")


def run_task(spark: SparkSession, task: str, landing: str, root: str) -> None:
    """Run one task over its whole backlog as a single micro-batch per query, then stop."""
    m = Medallion(spark, MedallionPaths(landing, root))
    if task == "bronze_ingest":
        queries = [m.bronze_job().start(AVAILABLE_NOW)]
    elif task == "silver_refine":
        queries = m.silver_job().start(AVAILABLE_NOW)
    elif task == "gold_aggregate":
        queries = m.gold_job().start(AVAILABLE_NOW)
    else:
        raise ValueError(f"unknown task {task!r}; expected one of {TASKS}")
    for q in queries:
        q.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("task", choices=TASKS)
    parser.add_argument("--landing", required=True, help="folder the order files land in")
    parser.add_argument("--root", required=True, help="folder for tables, checkpoints and the schema store")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"orderflow-{args.task}").getOrCreate()
    run_task(spark, args.task, args.landing, args.root)


if __name__ == "__main__":
    main()
