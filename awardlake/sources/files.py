"""Hadoop FileSystem helpers for small listings, marker files and renames on any configured file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Each rename is a round trip to the file system, so run several concurrently.
_RENAME_THREADS = 8

_HIERARCHICAL_SCHEMES = "file", "hdfs"


def _path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _path_class(spark)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip this name as a marker or temporary file."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Adapt ``path`` for Spark's streaming file source: a file becomes a glob, a directory is unchanged."""
    parent, separator, name = path.rpartition("/")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return f"{parent}{separator}{{{name}}}" if fs.isFile(hadoop_path) else path


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that Spark's readers match ``name`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``. The catalog would resolve a relative path against a different base."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden children, or an empty list if it is not a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def get_modification_times(spark: SparkSession, path: str) -> dict[str, int]:
    """Return each child's modification time, or 0 on object stores, which do not track it for directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return {}
    is_hierarchical = fs.getUri().getScheme() in _HIERARCHICAL_SCHEMES
    statuses = fs.listStatus(hadoop_path)
    return {
        status.getPath().getName(): (
            status.getModificationTime() if is_hierarchical else 0
        )
        for status in statuses
    }


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the committed data files under ``path``, as relative paths."""
    fs, hadoop_path = _get_fs_and_path(spark, path)

    def walk(directory, prefix: str) -> Iterator[str]:
        for status in fs.listStatus(directory):
            name = status.getPath().getName()
            if name.startswith("part-"):
                yield prefix + name
            elif (
                not name.startswith(".")
                and name != "_temporary"
                and status.isDirectory()
            ):
                yield from walk(status.getPath(), f"{prefix}{name}/")

    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return sorted(walk(hadoop_path, ""))


def iter_hidden_paths(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the underscore-prefixed paths that readers skip. The file system filters each level by glob."""
    (fs, _), path_cls = _get_fs_and_path(spark, path), _path_class(spark)
    while fs.globStatus(path_cls(path)):
        for status in fs.globStatus(path_cls(f"{path}/_*")) or []:
            if (name := status.getPath().getName()) != "_SUCCESS" and _is_hidden(name):
                yield status.getPath().toString()
        path += "/[^._]*"


def find_last_numbered_child(spark: SparkSession, path: str) -> int:
    """Return the last of the children numbered 1, 2, 3, ..., or 0 if none. Uses binary search to avoid a listing."""
    (fs, hadoop_path), path_cls = _get_fs_and_path(spark, path), _path_class(spark)

    def child_exists(number: int) -> bool:
        return fs.exists(path_cls(hadoop_path, str(number)))

    low, high = 0, 1
    while child_exists(high):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if child_exists(mid) else (low, mid)
    return low


def make_folders(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"The folder {path} could not be made")


def move_all(
    spark: SparkSession, moves: Sequence[tuple[str, str]], must_arrive: bool = False
) -> None:
    """Rename files or directories without overwriting. Missing sources are skipped.

    With ``must_arrive``, a missing source is an error unless its target already exists.
    """
    if not moves:
        return
    (fs, _), path_cls = _get_fs_and_path(spark, moves[0][1]), _path_class(spark)

    def rename(move: tuple[str, str]) -> None:
        source, target = map(path_cls, move)
        if fs.exists(source) and not fs.exists(target):
            fs.mkdirs(target.getParent())
            fs.rename(source, target)
        if fs.exists(source) or must_arrive and not fs.exists(target):
            raise OSError(f"{move[0]} could not be moved to {move[1]}")

    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(pool.map(rename, moves))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_or_create_text(spark: SparkSession, path: str, proposal: str) -> str:
    """Return the text at ``path``, creating the file with ``proposal`` if it does not exist."""
    if exists(spark, path):
        return read_text(spark, path)
    create_text(spark, path, proposal)
    return proposal


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = _path_class(spark)(hadoop_path.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
