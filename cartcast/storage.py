"""Storage utilities for the cluster's shared file system.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="cartcast-")
    if not current_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory for persistent output."""
    return f"{get_checkpoint_dir(spark)}/cartcast/{purpose}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory, to be deleted on application exit."""
    folder = make_unique_path(spark, purpose)
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, preserving partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as temporary Parquet files, so that later passes scan only the data they need."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ManagedFolders:
    """Track directories for cleanup. Only those created and then released by this instance can be deleted."""

    def __init__(self):
        self._created, self._released = {}, []

    def create(self, spark: SparkSession, parent: str, prefix: str) -> str:
        """Create an empty, uniquely named directory in ``parent`` and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        file_system, path = self._created[name] = _locate(spark, f"{parent}/{name}")
        file_system.mkdirs(path)
        return name

    def release(self, names: Iterable[str]) -> None:
        """Mark directories for deletion, ignoring any that this instance did not create."""
        self._released += [
            self._created.pop(name) for name in names if name in self._created
        ]

    def remove_released(self) -> None:
        """Delete the released directories."""
        while self._released:
            file_system, path = self._released.pop()
            file_system.delete(path, True)


def reserve_output_dir(spark: SparkSession, folder: str, job: str = "batch") -> str:
    """Reserve an output directory for one ``job`` type and return its path. Reruns may overwrite its contents.

    A sibling marker file records ownership. Raises ``FileExistsError`` before writing anything if the directory
    has files but no marker (not cartcast output), or belongs to another job type (incompatible file layout).
    """
    _, path = _locate(spark, folder)
    marker = f"{path.getParent().toString() or '.'}/_{path.getName()}.cartcast"
    if not exists(spark, marker):
        if has_glob_match(spark, folder, "*"):
            raise FileExistsError(
                f"{folder} holds files that cartcast did not write; choose another output folder"
            )
        write_note(spark, marker, job)
    elif (owner := read_note(spark, marker) or "batch") != job:
        raise FileExistsError(
            f"{folder} belongs to a {owner} job, not to a {job} job; choose another output folder"
        )
    return folder


def materialize_once(
    spark: SparkSession, source: str, folder: str, write: Callable[[str], None]
) -> str:
    """Reserve ``folder`` and call ``write(folder)``, unless an earlier run completed the write. Return ``folder``.

    Use this for data that must be unchanged when a job resumes, such as its input files or model. Raises
    ``FileExistsError`` if the files at ``source`` have since changed, as that indicates a new job, not a resumed one.
    """
    marker = f"{folder}/_DERIVED"
    source_fingerprint = str(fingerprint(spark, source))
    stored_fingerprint = read_note(spark, marker) if exists(spark, marker) else ""
    if not stored_fingerprint:
        write(reserve_output_dir(spark, folder))
        write_note(spark, marker, source_fingerprint)
    elif stored_fingerprint != source_fingerprint:
        raise FileExistsError(
            f"{folder} was made from other data than {source} now holds; choose a new output folder"
        )
    return folder


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path in ``folder`` matches a Hadoop glob pattern."""
    file_system, path = _locate(spark, f"{folder}/{pattern}")
    return len(file_system.globStatus(path) or []) > 0


def count_files(spark: SparkSession, location: str) -> int:
    """Count the data files at ``location`` without reading their contents."""
    return spark.read.format("binaryFile").load(location).count()


def fingerprint(spark: SparkSession, location: str) -> int | None:
    """Hash the paths, sizes and modification times of the data files at ``location`` without reading their contents."""
    files = spark.read.format("binaryFile").load(location)
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def write_note(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, such as a commit marker."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file."""
    file_system, path = _locate(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_note(spark: SparkSession, location: str) -> str:
    """Read a text file written by ``write_note``."""
    file_system, path = _locate(spark, location)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``. PySpark has no public API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
