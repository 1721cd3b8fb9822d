"""Session helpers: building a session and locating shared folders.

Jobs that cut lineage or keep state write into the cluster's shared checkpoint
folder (``spark.checkpoint.dir``).  The folder is read from the session; a
local session without one gets a fresh scratch folder, while a cluster session
without one is an error, because a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.sevora.outputDir"


def build_session(app_name: str = "sevora", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution and skew handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so checkpoints survive executor loss")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sevora-ckpt-"))
    sc._sevora_scratch_checkpoint = sc.getCheckpointDir()
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs.

    ``spark.sevora.outputDir`` when set; otherwise beside the shared checkpoint
    folder named by the session, or, for a local session without one, a fixed
    folder under the system temporary directory so local reruns reuse stages.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current and current == getattr(sc, "_sevora_scratch_checkpoint", None):
        current = None
    named = current or spark.conf.get("spark.checkpoint.dir", None)
    if named or not _is_local(spark):
        return checkpoint_dir(spark).rstrip("/") + "/sevora-output"
    return os.path.join(tempfile.gettempdir(), "sevora-output")


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Names, sizes and modification times of the files under ``data_dir``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return "missing"
    files = fs.listFiles(path, True)
    entries = []
    while files.hasNext():
        status = files.next()
        entries.append((status.getPath().toString(), status.getLen(),
                        status.getModificationTime()))
    return hashlib.sha1(repr(sorted(entries)).encode()).hexdigest()


_CODE_FINGERPRINT: list[str] = []


def code_fingerprint() -> str:
    """Hash of this package's source, so stages are reused only by the same code."""
    if not _CODE_FINGERPRINT:
        import sevora
        root = os.path.dirname(os.path.abspath(sevora.__file__))
        digest = hashlib.sha1()
        for base, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    digest.update(os.path.relpath(full, root).encode())
                    with open(full, "rb") as fh:
                        digest.update(fh.read())
        _CODE_FINGERPRINT.append(digest.hexdigest())
    return _CODE_FINGERPRINT[0]


def job_dir(spark: SparkSession, job: str, data_dir: str, *params) -> str:
    """A stable output folder for one job over one input folder and parameter set.

    The key includes a fingerprint of the input files and of this package's
    code, so changed inputs or code never reuse stages computed before.
    """
    ident = (os.path.abspath(data_dir) if "://" not in data_dir else data_dir,
             input_fingerprint(spark, data_dir), code_fingerprint(), params)
    key = hashlib.sha1(repr(ident).encode()).hexdigest()[:12]
    return f"{output_root(spark).rstrip('/')}/{job}-{key}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Functions handed to ``mapInPandas`` are pickled by reference, so executors
    need the package; it is zipped on the driver and distributed by Spark.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_sevora_shipped", False):
        return
    import sevora
    root = os.path.dirname(os.path.abspath(sevora.__file__))
    parent = os.path.dirname(root)
    folder = tempfile.mkdtemp(prefix="sevora-pkg-")
    archive = os.path.join(folder, "sevora.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    sc._sevora_shipped = True
