"""Access to the named input tables of a data folder and to the job's work folder."""

from __future__ import annotations

import io
import os
import pathlib
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (``<data_dir>/<name>.parquet``) with its own schema."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables, models and stream state.

    It is the session's ``spark.checkpoint.dir``.  Only a local session may go
    without one; it then gets a fresh private folder so tests run anywhere.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="txrisk-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    path = f"{shared_dir(spark)}/txrisk/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


@contextmanager
def fresh_session(spark: SparkSession) -> Iterator[SparkSession]:
    """A new session, active inside the block, so that models are loaded in it."""
    fresh = spark.newSession()
    fresh.createDataFrame([], "x int")  # creating a table makes its session the active one
    try:
        yield fresh
    finally:
        spark.createDataFrame([], "x int")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    Stages that run Python on executors (pandas functions, stateful stream
    functions) import it there.  The package is zipped into the shared folder
    and added with ``addPyFile``, as ``--py-files`` would at submit time.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    packed = io.BytesIO()
    package = pathlib.Path(__file__).resolve().parent
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.write(source, source.relative_to(package.parent))
    # Hadoop's file API reaches whatever store holds the shared folder
    target = sc._jvm.org.apache.hadoop.fs.Path(f"{run_dir(spark, 'package')}/txrisk.zip")
    out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    out.write(packed.getvalue())
    out.close()
    sc.addPyFile(target.toString().removeprefix("file:"))
    _shipped.add(app)
