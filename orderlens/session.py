"""Spark session helpers.

The library never starts a session on import.  `build_session` is a
convenience for command-line use and tests; on a cluster pass the session
you already have.  Iterative jobs cut their lineage with reliable
checkpoints in the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = None, app_name: str = "orderlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at run time and
    splits skewed join partitions; timestamps are interpreted in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, setting one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared file system folder and
    is used as is.  Only when it is unset (a local test run) is ``fallback``
    (or a fresh folder under the system temp dir) installed.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if fallback is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile
        fallback = tempfile.mkdtemp(prefix="orderlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for job outputs."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: survives executor loss, unlike a local checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def input_digest(spark: SparkSession, path: str) -> str:
    """Short digest of the names, sizes and times of the files under ``path``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    row = files.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))).first()
    return f"{row[0]:x}-{row[1] % 2**64:016x}"


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` does.

    Grouped-map and Arrow UDFs pickle references to functions of this
    package, so executors must be able to import it.  The package sources
    are zipped once per application into the shared checkpoint folder and
    added with ``addPyFile``; later calls are free."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    base = ensure_checkpoint_dir(spark)
    if "://" in base and not base.startswith("file:"):
        # A cluster file system: the package is expected on the workers
        # already (``spark-submit --py-files orderlens.zip`` or the image).
        _SHIPPED.add(sc.applicationId)
        return
    import zipfile
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(base.removeprefix("file:"), f"pyfiles-{uuid.uuid4().hex[:12]}", "orderlens.zip")
    os.makedirs(os.path.dirname(out), exist_ok=True)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write one small JSON record as its own folder through Spark, so it
    lands on whatever file system the path names (HDFS, object store or
    local).  The output committer publishes the folder only when the write
    has finished, so a reader never sees half a record."""
    import json
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1) \
         .write.mode("overwrite").text(path)


def read_records(spark: SparkSession, pattern: str) -> list[dict]:
    """Every record written by ``write_record`` under a path glob; an empty
    list when nothing matches yet.  Meant for small bookkeeping records."""
    import json
    from pyspark.errors import AnalysisException
    try:
        rows = spark.read.text(pattern).collect()
    except AnalysisException:
        return []
    return [json.loads(r["value"]) for r in rows]
