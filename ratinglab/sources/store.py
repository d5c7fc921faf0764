"""Stored tables written all-or-nothing.

A job writes each of its tables into a fresh run folder and, only after all
of them are complete, a small commit marker naming the run. Readers take the
newest committed run, so a job stopped half-way leaves the previous tables
readable and unchanged, and a rerun rewrites every table completely.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.session import path_exists, work_root


def new_run_id() -> str:
    """Sortable, unique run name: nanosecond time then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps its tables; every data folder has its own."""
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{job}/{folder}"


def commit_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], run: str | None = None) -> str:
    """Write every table under ``root/<name>/<run>``, then the commit marker of the run."""
    run = run or new_run_id()
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}/{run}")
    marker = spark.createDataFrame([(run, sorted(tables))], "run string, tables array<string>")
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_commits/{run}")
    return run


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed run under ``root``, or None when nothing was committed."""
    if not path_exists(spark, f"{root}/_commits"):
        return None
    # a stop during a commit leaves a folder without a readable file
    markers = spark.read.schema("run string").option("recursiveFileLookup", "true").parquet(f"{root}/_commits")
    row = markers.agg(F.max("run").alias("run")).first()
    return None if row is None else row["run"]


def read_committed(spark: SparkSession, root: str, name: str, run: str | None = None) -> DataFrame:
    """Read table ``name`` of the given run, or of the newest committed run."""
    run = run or latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return spark.read.parquet(f"{root}/{name}/{run}")


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same rows with the same multiplicities and types (NULL equals NULL)."""
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType) for f in b.schema.fields]:
        return False
    both = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    # each row must come as often in one as in the other
    return both.groupBy(*a.columns).agg(F.sum("_side").alias("_more")).where("_more <> 0").isEmpty()


def roundtrip_splits(spark: SparkSession, split: DataFrame, columns: list[str], root: str) -> DataFrame:
    """Store train and validation, read them back from storage and compare them as multisets."""
    parts = {
        name: split.where(F.col("split") == name).select(*columns) for name in ("train", "validation")
    }
    run = commit_tables(spark, root, parts)
    rows = []
    for name, written in parts.items():
        read = read_committed(spark, root, name, run)
        rows.append((name, written.count(), read.count(), same_multiset(written, read)))
    return spark.createDataFrame(rows, "split string, rows_written bigint, rows_read bigint, same boolean")
