"""List, read, write and copy files by exact name from Spark tasks, on any shared file system.

Spark's writers generate their own file names. Its file listings are collected in a single process and skip empty
files and names starting with ``_`` or ``.``. That is unsuitable for snapshots and published objects, so tasks access
them through Arrow file systems (mounted, HDFS, object stores). Each file is written atomically, which also makes
task retries safe.
"""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from fnmatch import fnmatchcase
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEMP_FILE_MARKER = ".unfinished-"
_TEMP_FILE_PATTERN = re.compile(re.escape(_TEMP_FILE_MARKER) + "[0-9a-f]{32}")
# File entries set size_bytes. Folders not yet listed set "below" instead: the glob patterns for the remaining levels.
_ENTRY_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("size_bytes", pa.int64()),
        ("below", pa.list_(pa.string())),
    ]
)
_ENTRY_DDL = "path string, size_bytes bigint, below array<string>"
# Patterns for a recursive listing. The top levels are repartitioned; each deeper subtree is listed by a single task.
_RECURSIVE_PATTERNS = ["**"] * 3
_REMOTE_THREADS = 16
_FILE_BATCH_SIZE = 64


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme Spark would use, so Spark and Arrow resolve it to the same location."""
    path = str(path).rstrip("/")
    if path.startswith("file:"):
        return "file:///" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return path
    default_fs = _get_default_filesystem(spark)
    if default_fs.startswith("file:"):
        return f"file://{Path(path).resolve()}"
    return f"{default_fs}/{path.lstrip('/')}"


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a qualified path, and the path within that file system."""
    if uri.startswith("file://"):
        return fs.LocalFileSystem(), uri.removeprefix("file://")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist, so a dataset with no files reads as empty."""
    filesystem, root = resolve_filesystem(qualify_path(spark, folder))
    filesystem.create_dir(root)


def list_subfolders(uri: str) -> list[str]:
    """Return the names of a qualified path's immediate subfolders, or an empty list if it does not exist."""
    filesystem, root = resolve_filesystem(uri)
    entries = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    return sorted(
        entry.base_name for entry in entries if entry.type == fs.FileType.Directory
    )


@contextmanager
def replacing(
    filesystem: fs.FileSystem, path: str, *, folder_exists: bool = False
) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that replaces ``path`` only after the write completes."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/{_TEMP_FILE_MARKER}{uuid.uuid4().hex}"
    if not folder_exists:
        filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def write_files(
    files_df: DataFrame, folder: str, *, keep_existing: bool = False
) -> int:
    """Write each row's ``content`` (text as UTF-8) to its ``path`` under ``folder`` and return the row count."""
    target_uri = qualify_path(files_df.sparkSession, folder)

    def write_batch(batch: pa.RecordBatch) -> None:
        def write_file(path: str, content: pa.Scalar) -> None:
            if not (keep_existing and filesystem.get_file_info(path).is_file):
                with replacing(filesystem, path, folder_exists=True) as stream:
                    stream.write(content.as_buffer())

        filesystem, root = resolve_filesystem(target_uri)
        paths = [_join_under_root(root, path) for path in batch["path"].to_pylist()]
        _map_files(
            filesystem, filesystem.create_dir, set(map(posixpath.dirname, paths))
        )
        _map_files(filesystem, write_file, paths, batch["content"])

    return _for_each_batch(
        files_df.select("path", col("content").cast("binary")), write_batch
    )


def write_lines(lines_df: DataFrame, headers: Mapping[str, str], folder: str) -> None:
    """Write each column in ``headers`` to ``<folder>/<column>/`` in one pass, as one file with a header per task."""
    target_uri = qualify_path(lines_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), name = (
            resolve_filesystem(target_uri),
            f"part-{TaskContext.get().partitionId():05d}.csv",
        )
        with ExitStack() as stack:
            streams = {
                column: stack.enter_context(
                    replacing(filesystem, f"{root}/{column}/{name}")
                )
                for column in headers
            }
            for column, stream in streams.items():
                stream.write(f"{headers[column]}\n".encode())
            for batch in batches:
                for column, stream in streams.items():
                    stream.write(b"\n".join([*batch[column].to_pylist(), b""]))
        yield from ()

    lines_df.select(*(col(column).cast("binary") for column in headers)).mapInArrow(
        write_partition, "nothing int"
    ).collect()


def read_files(listing_df: DataFrame, uri: str) -> DataFrame:
    """Return ``file_path`` and ``file_text`` for each ``path`` from ``find_files``, on the file system of ``uri``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_file(path: str) -> str:
            with filesystem.open_input_stream(path, compression=None) as stream:
                return stream.read().decode(errors="replace")

        filesystem, _ = resolve_filesystem(uri)
        for batch in batches:
            for offset in range(0, len(batch), _FILE_BATCH_SIZE):
                paths = batch["path"].slice(offset, _FILE_BATCH_SIZE)
                texts = _map_files(filesystem, read_file, paths.to_pylist())
                yield pa.record_batch(
                    {"file_path": paths, "file_text": pa.array(texts, pa.string())}
                )

    return _repartition_paths(listing_df.select("path")).mapInArrow(
        read_partition, "file_path string, file_text string"
    )


def copy_files(paths_df: DataFrame, source_folder: str, target_folder: str) -> int:
    """Stream each ``source_path`` in ``source_folder`` to ``path`` in ``target_folder`` and return the file count."""
    spark = paths_df.sparkSession
    source_uri = qualify_path(spark, source_folder)
    target_uri = qualify_path(spark, target_folder)

    def copy_batch(batch: pa.RecordBatch) -> None:
        def copy_file(source_path: str, target_path: str) -> None:
            with (
                source_fs.open_input_stream(
                    _join_under_root(source_root, source_path), compression=None
                ) as source_stream,
                replacing(
                    target_fs, _join_under_root(target_root, target_path)
                ) as target_stream,
            ):
                target_stream.upload(source_stream)

        source_fs, source_root = resolve_filesystem(source_uri)
        target_fs, target_root = resolve_filesystem(target_uri)
        _map_files(
            target_fs,
            copy_file,
            batch["source_path"].to_pylist(),
            batch["path"].to_pylist(),
        )

    return _for_each_batch(
        _repartition_paths(paths_df.select("source_path", "path")), copy_batch
    )


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the size in bytes of the file at ``path``, or ``None`` if there is no such file."""
    filesystem, fs_path = resolve_filesystem(qualify_path(spark, path))
    file_info = filesystem.get_file_info(fs_path)
    return file_info.size if file_info.is_file else None


def list_files(
    spark: SparkSession, folder: str, *, missing_ok: bool = False
) -> DataFrame:
    """Return the relative ``path`` and ``size_bytes`` of every file under ``folder``, listed level by level in tasks.

    With ``missing_ok``, a missing folder is treated as empty. Any other file system error is raised.
    """
    uri = qualify_path(spark, folder)
    _, root = resolve_filesystem(uri)
    files_df = _walk(spark, uri, [(root, _RECURSIVE_PATTERNS)], missing_ok)
    return files_df.select(
        substr("path", lit(len(root) + 2)).alias("path"), "size_bytes"
    )


def find_files(
    spark: SparkSession,
    folders: Sequence[str],
    name_pattern: str,
    *,
    missing_ok: bool = False,
) -> DataFrame:
    """Like ``list_files``, but list only files matching ``name_pattern`` directly in ``folders``.

    All folders must be on the same file system. Folders and ``name_pattern`` support ``*``, ``?`` and ``[...]``;
    folders also support ``{a,b}``. Each returned ``path`` is a full path rather than a relative one.
    """
    patterns = [
        pattern
        for folder in folders
        for pattern in _expand_braces(qualify_path(spark, folder))
    ]
    if len({re.match(r"[^/]*//[^/]*", pattern)[0] for pattern in patterns}) != 1:
        raise ValueError(f"Expected folders on one file system, not {list(folders)}")
    roots = []
    for pattern in patterns:
        base = get_glob_base(pattern)
        roots.append(
            (
                resolve_filesystem(base)[1],
                [
                    *pattern.removeprefix(base).replace("**", "*").split("/")[1:],
                    name_pattern,
                ],
            )
        )
    return _walk(spark, get_glob_base(patterns[0]), roots, missing_ok)


def get_glob_base(pattern: str) -> str:
    """Return the folder prefix of a glob pattern, up to the first segment that contains a wildcard."""
    return re.sub(r"/[^/]*[*?[{].*", "", pattern, flags=re.DOTALL)


@lru_cache(maxsize=4)
def _get_default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first()["value"].rstrip("/")


def _expand_braces(pattern: str) -> list[str]:
    match = re.search(r"\{([^{}]*)\}", pattern)
    if not match:
        return [pattern]
    variants = (
        pattern[: match.start()] + option + pattern[match.end() :]
        for option in match[1].split(",")
    )
    return [expanded for variant in variants for expanded in _expand_braces(variant)]


def _walk(
    spark: SparkSession,
    uri: str,
    roots: Sequence[tuple[str, list[str]]],
    missing_ok: bool,
) -> DataFrame:
    """List the files matching each root's patterns (one per level). The driver only inspects the roots."""
    filesystem, _ = resolve_filesystem(uri)
    missing_roots = {
        root
        for root, _ in roots
        if filesystem.get_file_info(root).type != fs.FileType.Directory
    }
    for root in missing_roots:
        filesystem.get_file_info(fs.FileSelector(root, allow_not_found=missing_ok))
    root_entries = [
        {"path": root, "below": patterns}
        for root, patterns in roots
        if root not in missing_roots
    ]

    def list_next_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs, _ = resolve_filesystem(uri)
        for batch in batches:
            yield batch.filter(batch["below"].is_null()).cast(_ENTRY_SCHEMA)
            for folder in batch.filter(batch["below"].is_valid()).to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(_list_entries(task_fs, folder["path"], folder["below"])),
                    _ENTRY_SCHEMA,
                )

    entries_df = spark.createDataFrame(
        pa.Table.from_pylist(root_entries, _ENTRY_SCHEMA), _ENTRY_DDL
    )
    for level in range(max((len(entry["below"]) for entry in root_entries), default=0)):
        entries_df = (
            _repartition_paths(entries_df) if level else entries_df
        ).mapInArrow(list_next_level, _ENTRY_DDL)
    return entries_df.select("path", "size_bytes")


def _list_entries(
    filesystem: fs.FileSystem, folder: str, patterns: list[str]
) -> Iterator[dict]:
    pattern, *subpatterns = patterns
    is_recursive = pattern == _RECURSIVE_PATTERNS[0]
    for entry in filesystem.get_file_info(
        fs.FileSelector(
            folder, recursive=is_recursive and not subpatterns, allow_not_found=True
        )
    ):
        if not fnmatchcase(entry.base_name, pattern) or _TEMP_FILE_PATTERN.fullmatch(
            entry.base_name
        ):
            continue
        if entry.is_file and (is_recursive or not subpatterns):
            yield {"path": entry.path, "size_bytes": entry.size}
        elif entry.type == fs.FileType.Directory and subpatterns:
            yield {"path": entry.path, "below": subpatterns}


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    """Repartition by path. Each tiny row represents a file or folder, so size-based partitioning gives too few tasks."""
    return paths_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism, "path"
    )


def _map_files(filesystem: fs.FileSystem, func: Callable, *iterables: Iterable) -> list:
    """Map ``func`` over the iterables, using a thread pool on remote file systems to overlap I/O waits."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return list(map(func, *iterables))
    with ThreadPoolExecutor(_REMOTE_THREADS) as pool:
        return list(pool.map(func, *iterables))


def _join_under_root(root: str, path: str) -> str:
    if ".." in path.split("/"):
        raise ValueError(f"Refusing a path that leaves its folder: {path!r}")
    return f"{root}/{path}"


def _for_each_batch(df: DataFrame, func: Callable[[pa.RecordBatch], None]) -> int:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count = 0
        for batch in batches:
            func(batch)
            row_count += batch.num_rows
        yield pa.record_batch({"handled": [row_count]})

    return sum(
        row.handled
        for row in df.mapInArrow(process_partition, "handled bigint").collect()
    )
