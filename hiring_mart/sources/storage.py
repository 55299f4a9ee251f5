"""Where jobs write, how they publish tables, and where lineage is cut.

Output goes under one root per source: ``hiring_mart.output.root`` from the
session if set, else the session's warehouse folder, which a cluster places on
shared storage. Tables are Snappy Parquet, replaced whole, and every write
reports its row count through an observed metric, so counting costs no
extra pass over the data.
"""

import hashlib
import logging
import os
import re
import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("hiring_mart")

OUTPUT_ROOT_CONF = "hiring_mart.output.root"


def output_base(spark: SparkSession) -> str:
    base = spark.conf.get(OUTPUT_ROOT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def _file_system(spark: SparkSession, path):
    """The Hadoop path and the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The full URI of a path; one that has a scheme does not depend on the working directory."""
    if "://" in path:
        return path
    hpath, fs = _file_system(spark, path)
    return fs.makeQualified(hpath).toString()


def mart_root(spark: SparkSession, source_dir: str) -> str:
    """Output root for the tables built from one source folder."""
    source = source_dir.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(source)) or "source"
    digest = hashlib.sha1(qualified(spark, source).encode("utf-8")).hexdigest()[:10]
    return f"{output_base(spark)}/hiring_mart/{name}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the session names one; otherwise a
    folder beside the output tables, which share its storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_base(spark)}/hiring_mart/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def write_table(df: DataFrame, path: str, name: str, mode: str = "overwrite") -> int:
    """Write ``df`` as Snappy Parquet at ``path`` and return the rows written."""
    observation = Observation(f"{name}-{uuid.uuid4().hex}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode(mode).option("compression", "snappy").parquet(path)
    rows = int(observation.get.get("rows", 0) or 0)
    log.info("wrote %s: %d rows to %s", name, rows, path)
    return rows


def publish(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace table ``name`` under ``root`` with ``df`` and return the stored table."""
    path = f"{root}/{name}"
    write_table(df, path, name)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (any Hadoop-compatible store)."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def table_written(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table was completely written at ``path`` (its commit marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


_COMMIT_LOCK = threading.Lock()
_LOG_SCHEMA = "name string, path string, tag string, rows bigint, seq bigint"


class CommittedTable:
    """A table replaced by whole versions, so no reader sees a half-written one.

    Each version is written to its own new folder; only after the write has
    succeeded is a row (name, version folder, tag, rows) appended to the
    commit log beside it. Readers take the newest committed version, so a
    stopped write leaves the previous version in place.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root
        self.name = name
        self.log_path = f"{root}/_commits"

    def _log(self) -> DataFrame | None:
        if not path_exists(self.spark, self.log_path):
            return None
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path).where(F.col("name") == self.name)

    def latest(self):
        """The newest commit row (path, tag, rows, seq) of this table, or None."""
        log = self._log()
        if log is None:
            return None
        return log.orderBy(F.col("seq").desc()).select("path", "tag", "rows", "seq").first()

    def read(self) -> DataFrame | None:
        head = self.latest()
        return None if head is None else self.spark.read.parquet(head["path"])

    def commit(self, df: DataFrame, tag: str) -> int:
        head = self.latest()
        seq = 0 if head is None else head["seq"] + 1
        path = f"{self.root}/{self.name}/v{seq:06d}-{uuid.uuid4().hex[:8]}"
        rows = write_table(df, path, self.name, mode="errorifexists")
        entry = self.spark.createDataFrame(
            [(self.name, path, tag, rows, seq)], _LOG_SCHEMA
        )
        # Two appends to one folder at once would share the committer's
        # temporary folder, so commits to a log are serialised.
        with _COMMIT_LOCK:
            entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return rows


def input_fingerprint(df: DataFrame) -> str:
    """A digest of the files a DataFrame reads: their names, lengths and times of change."""
    files = []
    for name in sorted(df.inputFiles()):
        # Names come as encoded URIs, which a path made from a plain string would encode again.
        hpath, fs = _file_system(df.sparkSession, df.sparkSession.sparkContext._jvm.java.net.URI(name))
        status = fs.getFileStatus(hpath)
        files.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(files).encode("utf-8")).hexdigest()[:16]
