"""Session helpers: shared scratch space and lineage cuts.

Jobs that write intermediate tables or checkpoints use the folder the cluster
names in ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a private folder, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written intermediates."""
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="pitchside-")
    spark.conf.set(_CHECKPOINT_CONF, folder)
    return folder


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/pitchside/{label}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return bool(files.exists(where))


def is_folder(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return bool(files.exists(where) and files.getFileStatus(where).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly under ``path``; none if it doesn't exist."""
    files, where = _file_system(spark, path)
    return [found.getPath().getName() for found in files.listStatus(where)] if files.exists(where) else []


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the shared folder.

    Later stages read the written files, so a lost executor never forces the
    upstream plan to run again, and repeated reads see identical rows.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path)
    # With its schema known, the table is opened without a job that reads a file's footer.
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would).

    Operators that run Python UDFs call this before building their plan; the
    package is zipped once per Spark context and distributed by Spark.
    """
    import os
    import shutil

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="pitchside-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "pitchside"), "zip",
        root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)
