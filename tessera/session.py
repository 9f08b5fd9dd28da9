"""Session settings and the shared work folder.

Iterative jobs (training, PageRank, transitive closure) and streaming jobs keep
state in files: per-round results that cut the lineage and let a stopped run
resume, and streaming checkpoints. These live under the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a private folder of its own.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or ``spark.checkpoint.dir``. A local session
    without one gets a fresh folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) so iterative and streaming jobs can keep state")
        configured = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str, keep_shuffle: bool = True) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps reuse it.

    Without ``keep_shuffle`` Spark deletes what it shuffled for this as soon as it is
    written, not when the driver next collects its garbage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if keep_shuffle:
        df.write.parquet(path)
    else:
        before = spark.conf.get(SHUFFLE_CLEANUP, "false")
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def bind_state(data: DataFrame, path: str, **params) -> None:
    """Tie the state kept in ``path`` to the data and parameters that it comes from.

    The first run notes them; a later one with other rows or parameters fails instead of
    going on from another table's state. The order of the rows doesn't matter.
    """
    spark = data.sparkSession
    row = data.select(F.xxhash64(*data.columns).alias("h")).agg(
        F.count("*"), F.coalesce(F.sum(F.col("h").cast("decimal(38,0)")), F.lit(0))).first()
    found = json.dumps({"rows": row[0], "sum": str(row[1]), **params}, sort_keys=True)
    note = f"{path.rstrip('/')}/_inputs"
    if path_exists(spark, f"{note}/_SUCCESS"):
        noted = spark.read.text(note).first()[0]
        if noted != found:
            raise ValueError(f"the state in {path} comes from other data or parameters: {noted}, not {found}")
    else:
        spark.createDataFrame([(found,)], "value string").coalesce(1).write.mode("overwrite").text(note)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [str(st.getPath().toString()) for st in (statuses or [])]
