"""Where jobs write their outputs.

Outputs go to the shared folder the cluster names in ``spark.checkpoint.dir``;
every run takes a new sub-folder, so nothing earlier is overwritten or
deleted.  Only a local session without that setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="riskframe-")
        spark.sparkContext.setCheckpointDir(root)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/riskframe/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new run folder and read it back, so that later steps start from stored rows."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class AlreadyPublished(Exception):
    """Another run has taken this place first."""


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the Parquet files that lie directly in ``folder``, in order; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(path) if fs.exists(path) else []
    return sorted(name for f in found if (name := f.getPath().getName()).endswith(".parquet") and not name.startswith((".", "_")))


def publish(df: DataFrame, folder: str, name: str) -> None:
    """Add ``df``, a few rows, to ``folder`` as the one file ``name``, all at once.

    The rows are written apart and then moved to their place, so readers see
    all of them or none.  If the file exists, nothing changes and
    ``AlreadyPublished`` is raised: of several runs that publish under one name, one succeeds.
    """
    spark = df.sparkSession
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    hadoop = jvm.org.apache.hadoop.fs
    apart = f"{folder.rstrip('/')}/_unpublished/{uuid.uuid4().hex}"
    df.coalesce(1).write.parquet(apart)
    source = hadoop.Path(f"{apart}/{file_names(spark, apart)[0]}")
    target = hadoop.Path(f"{folder.rstrip('/')}/{name}")
    files = hadoop.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(source, target, gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
    except Exception as error:
        if "FileAlreadyExists" in str(error) or files.util().exists(target):
            raise AlreadyPublished(f"{target} exists") from None
        raise
