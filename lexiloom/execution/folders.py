"""Helpers for Hadoop-compatible file systems and scratch space shared by all executors."""

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_run_dirs: dict[tuple[str, str], str] = {}
_run_dirs_lock = threading.Lock()


def join_path(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``, which may be a URI."""
    return posixpath.join(str(directory), *parts)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def require_new_path(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"refusing to overwrite {path}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def files_signature(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and mtime of all files under ``paths`` without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(coalesce(digest, lit(0)))).first()[0]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory for intermediate results, setting the checkpoint dir if unset.

    Only local mode may fall back to a temporary directory: on a cluster, that directory would be
    lost along with its executor.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="lexiloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


class Scratch:
    """A unique temporary path in the shared directory, deleted when the run ends."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._path = join_path(_get_run_dir(spark), f"{prefix}-{uuid.uuid4().hex}")

    @property
    def path(self) -> str:
        """The path to write to."""
        return self._path

    def discard(self) -> None:
        """Delete the path recursively to free space before the run ends."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for output that is only needed during this run."""
    return Scratch(spark, prefix).path


def _get_run_dir(spark: SparkSession) -> str:
    """Get or create this run's subdirectory of the shared directory, marked for deletion on exit."""
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _run_dirs_lock:
        if cache_key not in _run_dirs:
            run_dir = join_path(shared_dir, f"lexiloom-{uuid.uuid4().hex}")
            fs, hadoop_path = _get_fs_and_path(spark, run_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _run_dirs[cache_key] = run_dir
        return _run_dirs[cache_key]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
