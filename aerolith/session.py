"""Session settings, table loading and shared storage locations.

Every job writes its durable output below one shared folder. On a cluster that
folder is the one the deployment names in ``spark.checkpoint.dir`` (or the
``aerolith.results.dir`` setting); both are read from the running session so a
job never falls back to a machine-local path there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RESULTS_CONF = "aerolith.results.dir"

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "aerolith",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``shuffle_partitions`` should be sized so one shuffle partition stays well
    inside executor memory at the target data size; AQE then coalesces small
    partitions at run time.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<tables_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the scan because callers select
    and filter on the returned DataFrame lazily.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system ``path`` names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def shared_dir(spark: SparkSession) -> str:
    """Root folder for job outputs, stream checkpoints and staged files.

    Order of preference: ``aerolith.results.dir``, then ``spark.checkpoint.dir``
    (suffixed with ``/aerolith``). A local-mode session with neither gets a
    fresh private folder under the system temp directory, which also becomes its
    checkpoint folder; any other session must name a shared folder.
    """
    configured = spark.conf.get(RESULTS_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        root = checkpoint.rstrip("/") + "/aerolith"
    elif spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir (or aerolith.results.dir) to a shared folder"
        )
    spark.conf.set(RESULTS_CONF, root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, below the shared folder, for one job run."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared target and return it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = spark.conf.get("spark.checkpoint.dir", None) or (shared_dir(spark) + "/checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return target


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored copy.

    Used when one result feeds several outputs: the plan runs once, lineage is
    cut at a file in the shared folder, and a lost executor cannot force the
    upstream scan and shuffles to run again. The schema is known, so no job looks for it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
