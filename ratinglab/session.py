"""Session helpers: a local session for tests and scripts, and lineage cutting."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "ratinglab",
) -> SparkSession:
    """A local session configured like the cluster one: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_root(spark: SparkSession) -> str:
    """Folder for tables that jobs write.

    ``spark.ratinglab.workDir`` when set, else the checkpoint folder, else the
    session's warehouse folder, where Spark keeps its managed tables.
    """
    configured = spark.conf.get("spark.ratinglab.workDir", None)
    if configured:
        return configured.rstrip("/")
    found = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not found:
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.ratinglab.workDir) to a shared folder for job output"
        )
    return found.rstrip("/") + "/ratinglab"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Cut the lineage of a result that several later stages reuse.

    With a checkpoint folder configured the result is written there as
    Parquet and read back, so a lost executor never forces a recomputation
    from the raw tables, and later reads get column pruning and filter
    pushdown. Otherwise it is persisted to memory and disk, which Spark can
    still recompute from its lineage.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        path = f"{folder.rstrip('/')}/materialized/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        out = spark.read.schema(df.schema).parquet(path)
        _MATERIALIZED[out] = path
        return out
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder is at ``path``, in whichever file system the path names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def discard(*tables: DataFrame) -> None:
    """Free what ``materialize`` stored for these tables; nothing may read them afterwards."""
    for df in tables:
        spark, path = df.sparkSession, _MATERIALIZED.pop(df, None)
        if path is None:
            df.unpersist()
        else:
            stored = spark._jvm.org.apache.hadoop.fs.Path(path)
            stored.getFileSystem(spark._jsc.hadoopConfiguration()).delete(stored, True)
