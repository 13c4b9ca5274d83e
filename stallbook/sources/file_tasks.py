"""Executor-side operations on landing files that Spark's built-in file sources do not support.

The built-in sources skip empty and hidden files and cannot read only a header. These `mapInArrow`
functions take a root location and Arrow batches of relative paths, and process one file at a time.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
HEADER_SCHEMA = pa.schema({"header": pa.list_(pa.string()), "read_error": pa.string()})

_BATCH_ROWS = 10_000
_QUOTED_FIELD = re.compile(r'"(?<![^,]")[^"]*(?:""[^"]*)*("?)')
_FIELD = re.compile(r',(?:"([^"]*(?:""[^"]*)*)"(?![^,])|([^,]*))')


def list_entries(root: str, spare_listings: int, batches: Batches) -> Batches:
    """List each folder's entries, recursing into at most `spare_listings` subfolders per task."""
    filesystem, base = resolve_filesystem(root)
    listing_budget = itertools.repeat(True, spare_listings)

    def walk_folders(folders: deque[str]) -> Iterator[tuple]:
        while folders:
            selector = fs.FileSelector(
                f"{base}/{folders.popleft()}", allow_not_found=True
            )
            for entry in filesystem.get_file_info(selector):
                path = entry.path[len(base) + 1 :]
                if entry.is_file:
                    yield path, False, entry.size, entry.mtime_ns // 1000
                elif entry.type == fs.FileType.Directory and next(
                    listing_budget, False
                ):
                    folders.append(path)
                elif entry.type == fs.FileType.Directory:
                    yield path, True, None, None

    for batch in batches:
        yield from _to_batches(
            walk_folders(deque(batch["path"].to_pylist())), ENTRY_SCHEMA
        )


def add_headers(root: str, batches: Batches) -> Batches:
    """Append the `HEADER_SCHEMA` columns, reading only the first record of each file."""
    filesystem, base = resolve_filesystem(root)

    def read_header(path: str) -> tuple:
        try:
            file = filesystem.open_input_file(f"{base}/{path}")
            with io.TextIOWrapper(
                file, "utf-8-sig", errors="replace", newline="\n"
            ) as lines:
                return _parse_first_record(lines), None
        except OSError as error:
            return [], str(error)

    for batch in batches:
        yield _with_columns(
            batch, map(read_header, batch["path"].to_pylist()), HEADER_SCHEMA
        )


def write_files(root: str, batches: Batches) -> Batches:
    """Write each row's `content` to its `path`. Task retries are idempotent."""
    filesystem, base = resolve_filesystem(root)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            target_path = _prepare_target(filesystem, base, path)
            with filesystem.open_output_stream(target_path, compression=None) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["path"])


def copy_files(root: str, target_root: str, batches: Batches) -> Batches:
    """Copy each `path` to the destination in its `copy` column, relative to `target_root`."""
    (source_fs, source_base), (target_fs, target_base) = resolve_filesystem(
        root
    ), resolve_filesystem(target_root)
    for batch in batches:
        for path, target_path in zip(
            batch["path"].to_pylist(), batch["copy"].to_pylist()
        ):
            target_path = _prepare_target(target_fs, target_base, target_path)
            fs.copy_files(f"{source_base}/{path}", target_path, source_fs, target_fs)
        yield batch.select(["path"])


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop location."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def _prepare_target(filesystem: fs.FileSystem, base: str, path: str) -> str:
    if not {"", ".", ".."}.isdisjoint(path.split("/")):
        raise ValueError(f"{path!r} is not a plain relative path")
    filesystem.create_dir(posixpath.dirname(f"{base}/{path}"))
    return f"{base}/{path}"


def _parse_first_record(lines: Iterator[str]) -> list[str]:
    record_lines = [
        next((line for line in lines if line not in ("\n", "\r\n", "\r")), "")
    ]
    while _ends_in_quotes(record_lines[-1], len(record_lines) > 1) and (
        next_line := next(lines, None)
    ):
        record_lines.append(next_line)
    record = "".join(record_lines).removesuffix("\n").removesuffix("\r")
    fields = _FIELD.findall("," + record) if record else []
    return [unquoted or quoted.replace('""', '"') for quoted, unquoted in fields]


def _ends_in_quotes(line: str, in_quotes: bool) -> bool:
    return _QUOTED_FIELD.findall('"' + line if in_quotes else line)[-1:] == [""]


def _to_columns(rows: Iterable[tuple], schema: pa.Schema) -> list[pa.Array]:
    return pa.array(list(rows), pa.struct(schema)).flatten()


def _to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while chunk := list(itertools.islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(_to_columns(chunk, schema), schema=schema)


def _with_columns(
    batch: pa.RecordBatch, rows: Iterable[tuple], extra_schema: pa.Schema
) -> pa.RecordBatch:
    return pa.record_batch(
        batch.columns + _to_columns(rows, extra_schema),
        batch.schema.names + extra_schema.names,
    )
