"""Session settings and shared storage locations.

Every job in the library runs on a caller-supplied ``SparkSession``. This module
holds the settings the jobs assume (UTC session zone, adaptive execution with
skew handling) and the rules for where jobs write their outputs:

* lineage cuts go to the cluster's shared checkpoint folder, read from the
  session setting ``spark.checkpoint.dir``;
* tables a job produces go under the output root, read from the session setting
  ``ledgerframe.output.dir`` or, when unset, the session's warehouse folder.

Each call that writes takes a fresh run folder under the root, so reruns never
clobber earlier results and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "ledgerframe.output.dir"

# Settings the jobs are written for. Adaptive execution re-plans joins at run
# time (broadcasting a side only when its measured size is under the
# threshold), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Target about 128 MB per shuffle partition after adaptive coalescing, and
    # split partitions five times the median (and over 256 MB) in skewed joins.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Let Spark remove the checkpoint files of lineage cuts once they are no
    # longer referenced, so the shared checkpoint folder does not grow per job.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 << 20, minimum: int = 8) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for an input of ``input_bytes``.

    Adaptive execution coalesces small partitions, so the setting only needs to
    be large enough that no partition of the largest shuffle exceeds the target.
    """
    return max(minimum, -(-input_bytes // target_bytes))


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "ledgerframe",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: on a cluster this must be shared
    storage, so the library never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(tests set a scratch folder of their own)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerframe"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job``; never reused, never deleted."""
    root = (base or output_root(spark)).rstrip("/")
    return f"{root}/{job}/run-{uuid.uuid4().hex[:12]}"


def ship_by_value(module) -> None:
    """Serialise ``module``'s functions by value when sent to Python workers.

    Lets Arrow-batched functions run on executors where this package is not
    installed; a deployment that ships the package with ``--py-files`` works
    the same way.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder.

    Used between stages of iterative jobs so plans stay short and a lost
    executor recomputes from the checkpoint rather than from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder.

    Like ``cut_lineage`` for large results: the table is compressed, and readers take
    only the columns and rows they need.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
