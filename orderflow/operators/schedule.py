"""Replay of a scheduler's run log: which successful attempt took which input.

A scheduled task that processes its backlog and stops takes everything that arrived
before it started and after the previous successful attempt started. Assigning inputs to
attempts is an as-of join of input times onto attempt start times. It is planned as an
equi-join on a coarse time bucket plus a range check, so the large side is never
compared with every attempt: each attempt interval is exploded into the buckets it
covers (a table bounded by the schedule, not the data) and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.joins import broadcast_if_small

SUCCEEDED = "SUCCEEDED"


def succeeded_attempts(job_runs: DataFrame, task: str) -> DataFrame:
    """(attempt_id, started_at) of the successful attempts of one task."""
    return job_runs.where(
        (F.col("task") == task) & (F.col("status") == SUCCEEDED) & F.col("started_at").isNotNull()
    ).select("attempt_id", "started_at")


def _bucket(ts, bucket_seconds: int):
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))


def assign_next_attempt(
    events: DataFrame,
    time_col: str,
    attempts: DataFrame,
    prefix: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``<prefix>_attempt_id`` and ``<prefix>_started_at``: the first attempt starting
    strictly after the event's time, or null when no attempt did.

    An event belongs to attempt k when ``started(k-1) <= time < started(k)``. The attempts
    are ordered in one window, which is bounded by the number of scheduled runs.
    """
    order = Window.partitionBy(F.lit(0)).orderBy("started_at", "attempt_id")
    iv = attempts.withColumn("_prev", F.lag("started_at").over(order))
    first_bucket = attempts.select(F.min(_bucket(F.col("started_at"), bucket_seconds))).scalar()
    iv = iv.select(
        F.col("attempt_id").alias(f"{prefix}_attempt_id"),
        F.col("started_at").alias(f"{prefix}_started_at"),
        F.col("_prev").alias("_iv_prev"),
        F.explode(
            F.sequence(
                _bucket(F.coalesce("_prev", "started_at"), bucket_seconds),
                _bucket(F.col("started_at"), bucket_seconds),
            )
        ).alias("_iv_bucket"),
    )
    iv = broadcast_if_small(iv)
    ev = events.withColumn("_ev_bucket", F.greatest(_bucket(F.col(time_col), bucket_seconds), first_bucket))
    t = ev[time_col]
    cond = (
        (ev["_ev_bucket"] == iv["_iv_bucket"])
        & (iv["_iv_prev"].isNull() | (t >= iv["_iv_prev"]))
        & (t < iv[f"{prefix}_started_at"])
    )
    return ev.join(iv, cond, "left").drop("_ev_bucket", "_iv_bucket", "_iv_prev")


def task_chain(job_runs: DataFrame, tasks: list[str]) -> DataFrame:
    """Per successful attempt of the first task, the attempt of each later task that took
    its output: the first successful attempt of that task starting after the upstream one.

    Columns: ``<task>_attempt_id`` and ``<task>_started_at`` for each task (null when no
    later attempt took it). The frame is as small as the run log.
    """
    first = tasks[0]
    chain = succeeded_attempts(job_runs, first).select(
        F.col("attempt_id").alias(f"{first}_attempt_id"), F.col("started_at").alias(f"{first}_started_at")
    )
    prev = first
    for task in tasks[1:]:
        chain = assign_next_attempt(chain, f"{prev}_started_at", succeeded_attempts(job_runs, task), task)
        prev = task
    return chain
