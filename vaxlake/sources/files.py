"""List, hash and copy files on the executors, streaming their content in chunks.

A DataFrame of files provides content in one of two columns: `payload` holds the bytes inline, and
`path` points to them in shared storage. Only `path` is suitable for multi-gigabyte files.
"""

import errno
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO, NamedTuple

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from vaxlake.operators.row_tasks import flat_map_rows
from vaxlake.sources.folders import Folder
from vaxlake.sources.tables import create_literal_table
from vaxlake.workspace import repartition_across_cores

CHUNK_BYTES = 4 * 2**20

# Files up to this size are fetched in one read. Opening an archive in place takes about a dozen.
WHOLE_READ_BYTES = 2**20

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StagedFile(NamedTuple):
    """A fully written file that has not yet been committed to its final path."""

    size: int
    sha256: str
    path: str


class InvalidFileNameError(Exception):
    """Raised when the file system rejects a file name. Unlike storage errors, not retryable."""


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path, without unescaping it."""
    scheme, host, path = re.fullmatch(
        r"(?s)(?:([a-z][\w+.-]*):(?://([^/]*))?)?(.*)", uri
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, base = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    return filesystem, base.rstrip("/") + path


def is_reachable(uri: str) -> bool:
    """Return whether this module can open a URI. Hadoop supports more file systems than Arrow."""
    try:
        locate(uri)
    except (OSError, ValueError, NotImplementedError):
        return False
    return True


def get_content_column(files: DataFrame) -> str:
    return "payload" if "payload" in files.columns else "path"


def open_content(content: bytes | str) -> BinaryIO:
    """Open a seekable stream over a `payload` or the file at a `path`."""
    if isinstance(content, bytes):
        return io.BytesIO(content)
    filesystem, path = locate(content)
    stream = filesystem.open_input_file(path)
    if stream.size() > WHOLE_READ_BYTES:
        return stream
    with stream:
        return io.BytesIO(stream.read())


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, CHUNK_BYTES), b"")


def compute_size_and_digest(
    chunks: Iterable[bytes], copy_to: BinaryIO | None = None
) -> tuple[int, str]:
    """Return the total size and SHA-256 of the chunks, optionally copying them in the same pass."""
    size, digest = 0, hashlib.sha256()
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return size, digest.hexdigest()


def repartition_files(files: DataFrame, key: str) -> DataFrame:
    """Repartition file paths across all cores. Inline payloads are not shuffled."""
    return (
        files
        if get_content_column(files) == "payload"
        else repartition_across_cores(files, key)
    )


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """List the `path` of every non-hidden file under `folder`. Spark's sources omit empty files."""

    def walk(uri: str) -> Iterator[tuple[str]]:
        filesystem, base_path = locate(uri)
        if filesystem.get_file_info(base_path).is_file:
            yield (uri,)
            return
        for entry in filesystem.get_file_info(
            fs.FileSelector(base_path, recursive=True)
        ):
            relative_path = entry.path[len(base_path) :]
            if entry.is_file and not re.search("/[._]", relative_path):
                yield (uri + relative_path,)

    uris = [(f"{folder.uri}/{name}",) for name in folder.names()]
    return flat_map_rows(
        create_literal_table(spark, uris, "uri string"),
        walk,
        ["uri"],
        [],
        "path string",
    )


def compute_file_digests(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute the `size` and `sha256` of the file at each `path`."""

    def hash_file(uri: str) -> Iterator[tuple[int, str]]:
        with open_content(uri) as stream:
            yield compute_size_and_digest(iter_chunks(stream))

    return flat_map_rows(
        repartition_files(files, "path"),
        hash_file,
        ["path"],
        keep,
        "size bigint, sha256 string",
    )


def stage_file(chunks: Iterable[bytes], staging_uri: str) -> StagedFile:
    """Write the chunks to a new file in an existing staging folder."""
    uri = f"{staging_uri}/{uuid.uuid4().hex}"
    filesystem, path = locate(uri)
    with filesystem.open_output_stream(path) as output:
        return StagedFile(*compute_size_and_digest(chunks, output), uri)


def make_subfolder(uri: str) -> str:
    """Create a uniquely named subfolder, to avoid contention among tasks writing to one folder."""
    filesystem, path = locate(subfolder_uri := f"{uri}/{uuid.uuid4().hex}")
    filesystem.create_dir(path)
    return subfolder_uri


def commit_staged_file(staged_uri: str, target_uri: str) -> None:
    """Move a staged file to its target on the same file system, so readers see no partial file.

    This is idempotent: a retried task succeeds if the file has already been moved.
    """
    (filesystem, staged_path), (_, target) = locate(staged_uri), locate(target_uri)
    try:
        filesystem.create_dir(posixpath.dirname(target))
        filesystem.move(staged_path, target)
    except FileNotFoundError:
        if not filesystem.get_file_info(target).is_file:
            raise
    except (OSError, ValueError) as error:
        if isinstance(error, ValueError) or error.errno == errno.ENAMETOOLONG:
            raise InvalidFileNameError(f"could not be stored: {error}") from error
        raise


def list_visible_files(filesystem: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    """List the files directly in a folder that Spark would read; empty if the folder is missing."""
    entries = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return [
        entry for entry in entries if entry.is_file and entry.base_name[0] not in "_."
    ]


def copy_folders(
    spark: SparkSession, names: Iterable[str], source: Folder, target: Folder
) -> None:
    """Copy non-hidden files from the named subfolders of `source` to the same paths in `target`."""
    source_uri, target_uri = source.uri, target.uri

    def copy_folder(name: str) -> Iterator[tuple[str]]:
        filesystem, source_dir = locate(f"{source_uri}/{name}")
        _, target_dir = locate(f"{target_uri}/{name}")
        for entry in list_visible_files(filesystem, source_dir):
            filesystem.create_dir(target_dir)
            filesystem.copy_file(
                entry.path, temp_path := f"{target_dir}/.{uuid.uuid4().hex}"
            )
            filesystem.move(temp_path, f"{target_dir}/{entry.base_name}")
            yield (entry.path,)

    folders = create_literal_table(spark, [(name,) for name in names], "name string")
    copied = flat_map_rows(folders, copy_folder, ["name"], [], "path string")
    copied.write.format("noop").mode("append").save()


def store_files(files: DataFrame, root: Folder, staging: Folder) -> DataFrame:
    """Copy each file to its `object_key` under `root`, via `staging`.

    A file whose `path` is already in `staging` and that has exactly one key is moved instead.

    `store_error` reports keys that are not valid file names. Any other error fails the task, which
    Spark can safely retry. Evaluation is lazy: nothing is stored until an action runs.
    """
    root_uri, staging_uri = root.uri, staging.uri

    def store_file(
        object_key: str, content: bytes | str, movable: bool
    ) -> Iterator[tuple[str | None]]:
        if not movable:
            with open_content(content) as source:
                content = stage_file(iter_chunks(source), staging_uri).path
        try:
            commit_staged_file(content, f"{root_uri}/{object_key}")
        except InvalidFileNameError as error:
            yield (str(error),)
        else:
            yield (None,)

    input_columns = ["object_key", get_content_column(files), "movable"]
    repartitioned = repartition_files(_add_movable_flag(files, staging), "object_key")
    return flat_map_rows(
        repartitioned, store_file, input_columns, ["object_key"], "store_error string"
    )


def _add_movable_flag(files: DataFrame, staging: Folder) -> DataFrame:
    if get_content_column(files) == "payload":
        return files.withColumn("movable", lit(False))
    movable_flags = (
        files.filter(col("path").startswith(f"{staging.uri}/"))
        .groupBy("path")
        .agg(
            F.min("object_key").alias("object_key"), (count("*") == 1).alias("movable")
        )
    )
    return files.join(movable_flags.drop("path").hint("merge"), "object_key", "left")
