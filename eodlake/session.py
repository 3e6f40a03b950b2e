"""Session helpers: a local session for tools and tests, and run folders.

Jobs that write intermediate or published tables need a folder every
executor can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; it is read from the running session and never
replaced when the cluster already sets it.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession


def local_session(app: str = "eodlake", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for command-line runs and tests.

    ``checkpoint_dir`` is applied only when the session does not name one.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if checkpoint_dir:
        builder = builder.config("spark.sql.warehouse.dir", f"{checkpoint_dir.rstrip('/')}/warehouse")
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared folder for checkpoints and working tables."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d and required:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    if d and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/") if d else None


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/eodlake/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas UDF steps).

    Zips the package once per application, writes it to the shared folder with
    Hadoop's file API (so any storage Spark can write to will do) and adds it as
    ``--py-files`` would.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for file in sorted(package.rglob("*")):
            if file.suffix in {".py", ".sql"}:
                archive.write(file, file.relative_to(package.parent))
    target = f"{run_folder(spark, 'pyfiles')}/eodlake.zip"
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content.getvalue()))
    out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
