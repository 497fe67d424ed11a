"""Session settings the jobs rely on, and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results:
# - UTC session zone, so DATE() of a snapshot time is its UTC day;
# - duplicate JSON keys keep their last value, as Python's json module does;
# - adaptive execution, so shuffle partition counts and skewed joins are re-planned at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the cluster's shared checkpoint directory.

    The cluster names its shared folder in ``spark.checkpoint.dir``. Only when the
    session has none (a local session, as in tests) is a local temporary folder
    created and registered as the checkpoint directory.
    """
    base = _checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster reach")
        base = tempfile.mkdtemp(prefix="snapmart-ckpt-")
        spark.sparkContext.setCheckpointDir(base)
        base = _checkpoint_dir(spark) or base
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def full_uri(spark: SparkSession, path: str) -> str:
    """A path as a full URI. One without a scheme lies in Spark's default file system, as it does for Spark's own reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()
