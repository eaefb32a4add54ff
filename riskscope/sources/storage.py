"""Shared storage, reliable checkpoints and small-file I/O on any Hadoop-compatible file system."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskscope.errors import SettingsError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def join(folder: str, *names: str) -> str:
    """Join path components onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set it as the checkpoint directory.

    On a cluster, configure it with ``spark.checkpoint.dir``. In local mode it may be left unset,
    in which case a temporary directory is created and then deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    if configured_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
        if not (
            checkpoint_dir
            and checkpoint_dir.startswith(_qualify_path(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise SettingsError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="riskscope-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return join(shared_folder(spark), "riskscope", f"{purpose}-{uuid.uuid4().hex}")


@dataclass
class NewFolder:
    """A uniquely named directory. Set ``keep`` to prevent deletion when its context exits."""

    path: str
    keep: bool = False


@contextmanager
def new_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[NewFolder]:
    """Yield a unique directory under ``parent``, deleted on exit unless ``keep`` is set."""
    folder = NewFolder(join(parent, f"{prefix}-{uuid.uuid4().hex}"))
    fs, hadoop_path = _resolve_hadoop_path(spark, folder.path)
    try:
        yield folder
    finally:
        if not folder.keep:
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path under the shared directory, deleted recursively on exit."""
    with new_folder(spark, join(shared_folder(spark), "riskscope"), purpose) as folder:
        yield folder.path


def write_table(frame: DataFrame, path: str) -> None:
    """Write a new Parquet table and immediately clean up the query's shuffle files.

    This way a multi-step job needs scratch disk space for only one step at a time.
    """
    conf = frame.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        frame.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialise(frame: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table under a shared ``folder`` and read it back.

    Unlike a checkpoint, the table supports cheap counts and column pruning.
    """
    path = join(folder, uuid.uuid4().hex)
    write_table(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def file_digests(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the SHA-256 digest of every file under a directory, keyed by relative path.

    Unlike a ``binaryFile`` scan, this includes empty files and names that start with ``_``.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    root = _qualify_path(spark, folder)
    files = fs.listFiles(hadoop_path, True)
    digests = {}
    while files.hasNext():
        path = files.next().getPath()
        with closing(fs.open(path)) as stream:
            digest = spark._jvm.org.apache.commons.codec.digest.DigestUtils.sha256Hex(
                stream
            )
        digests[path.toString().removeprefix(f"{root}/")] = digest
    return digests


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a sorted string column to a single file without holding it all in memory."""
    spark = lines.sparkSession
    with scratch_folder(spark, "lines") as folder:
        lines.write.text(folder)
        part_files = [
            name for name in list_names(spark, folder) if name.startswith("part-")
        ]
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        with closing(fs.create(hadoop_path, True)) as output_stream:
            for name in sorted(part_files, key=lambda name: int(name.split("-")[1])):
                part_fs, part_path = _resolve_hadoop_path(spark, join(folder, name))
                with closing(part_fs.open(part_path)) as input_stream:
                    input_stream.transferTo(output_stream)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file atomically via a rename. An existing file is left unchanged."""
    if exists(spark, path):
        return
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects, which PySpark does not wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
