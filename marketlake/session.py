"""Session settings and shared storage locations.

Every job runs with the session time zone set to UTC: all stored times are
UTC instants with microsecond precision.

Jobs that persist state (tables, stream checkpoints, staging output) place it
under the shared folder the cluster names in ``spark.checkpoint.dir``. Only
when that setting is absent in a local session (as in tests) is a private
temporary folder used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job state, from ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster
    such a folder would be visible to one machine only, so there it's an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/marketlake/{job}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, job: str, drop_shuffles: bool = False) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back: computed once, and safe from lost executors.

    With ``drop_shuffles``, the shuffle files of the write are deleted right after it, not when
    the driver next collects its garbage.
    """
    spark, setting = frame.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = run_dir(spark, job), spark.conf.get(setting)
    spark.conf.set(setting, str(drop_shuffles or before == "true").lower())
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(frame.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created during the current run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def move_path(spark: SparkSession, path: str, dest: str) -> None:
    """Rename a file or folder within one file system; the folder that takes it is made if missing."""
    fs, jpath = _fs(spark, path)
    jdest = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dest)
    fs.mkdirs(jdest.getParent())
    if not fs.rename(jpath, jdest):
        raise RuntimeError(f"could not move {path} to {dest}")


def touch_file(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath).close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile()] if fs.exists(jpath) else []


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def local_name(spark: SparkSession, path: str) -> str | None:
    """The name by which Python opens a file on a local or mounted folder; None for other file systems."""
    fs, jpath = _fs(spark, path)
    return jpath.toUri().getPath() if fs.getUri().getScheme() == "file" else None


def file_sizes(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Local name and size of each data file that Spark wrote into ``folder``, in order."""
    fs, jpath = _fs(spark, folder)
    return sorted((s.getPath().toUri().getPath(), s.getLen()) for s in fs.listStatus(jpath) if s.getPath().getName().startswith("part-"))


def publish_file(spark: SparkSession, path: str, dest: str) -> None:
    """Move a finished file to ``dest``, which must not exist."""
    if path_exists(spark, dest):
        raise FileExistsError(f"{dest} already exists")
    move_path(spark, path, dest)


def publish_single_file(spark: SparkSession, staging_dir: str, dest: str) -> None:
    """Move the one data file Spark wrote into ``staging_dir`` to ``dest``, then
    remove the staging folder (which this library created for the write)."""
    fs, jstaging = _fs(spark, staging_dir)
    parts = [s.getPath() for s in fs.listStatus(jstaging) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one data file in {staging_dir}, found {len(parts)}")
    publish_file(spark, parts[0].toString(), dest)
    fs.delete(jstaging, True)
