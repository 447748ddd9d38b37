"""Session settings and the shared working folder.

Jobs that write (reports, stream sinks, checkpoints) need a folder that every
executor can reach. It comes from the session: ``skyfold.output.dir`` when set,
else ``spark.checkpoint.dir``. Nothing here falls back to a machine-local path.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution (runtime broadcast
# conversion, partition coalescing, skew-join splitting), UTC timestamps and
# Arrow transfer for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # JSON payloads that repeat a member name keep its last value, as the chat
    # clients' JavaScript parser does, instead of failing to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Stream state (deduplication keys, per-line versions) lives on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "skyfold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Root folder for outputs and checkpoints, read from the session."""
    root = spark.conf.get("skyfold.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or skyfold.output.dir) "
            "to a location every executor can reach")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False, source: str | None = None) -> str:
    """Folder of one job under the shared root.

    With ``fresh`` a new sub-folder is taken for this run (used for streams whose
    checkpoint belongs to a single run); otherwise the path is stable so that a
    rerun replaces its own earlier output. ``source`` (the input location)
    gives each input its own stable folder, so runs over different inputs
    never mix their partitions.
    """
    path = f"{shared_dir(spark)}/skyfold/{job}"
    if source is not None:
        path = f"{path}/src-{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{path}/run-{uuid.uuid4().hex[:12]}" if fresh else path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers.

    Jobs with pandas steps pickle functions by reference, so executors need
    the package. When it is not installed on the cluster, a zip of it is
    written once per application under the shared folder and added with
    ``addPyFile``; executors fetch it from the driver.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{job_dir(spark, 'pyfiles')}/{app}/skyfold.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
