"""Streaming source over growing log files: only bytes appended since the last
poll are read, and only complete lines.

Offsets are ``{file: {"end": byte, "head": fingerprint}}``.  At each poll the
driver lists the folder and, per file, finds the last newline byte (reading
backwards from the end, usually a few kilobytes) and a fingerprint of the
file's first line.  A micro-batch reads, per file, the bytes from the
previous end to the new one; a file whose fingerprint changed or whose
complete part shrank below the previous end is read again from its start, as
a new file.  The reading itself happens on executors, in byte ranges of at
most ``maxBytesPerPartition`` that follow the usual split rule (a range emits
the lines that start inside it), so a large append is read in parallel.
Files are opened through pyarrow's filesystems, so the folder may be a local
or mounted path or a URI such as ``hdfs://``.
Offsets live in the query's checkpoint, so a restarted query resumes at the
first byte it has not yet committed and never emits a line twice.
"""

from __future__ import annotations

import fnmatch
import hashlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyarrow import fs as pafs

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("byte_offset", LongType()),
    StructField("line", StringType()),
])
# Bits of ``arrival`` that hold a line's position in its file; the file's place among
# all files by name stands above them.
POSITION_BITS = 40

HEAD_BYTES = 64
TAIL_BLOCK = 64 * 1024
READ_BLOCK = 1024 * 1024
DEFAULT_PARTITION_BYTES = 64 * 1024 * 1024
# Files that a poll looks into at the same time.
OPEN_AT_ONCE = 64


def filesystem(path: str):
    """The pyarrow filesystem and inner path of a folder or file: a URI
    (``hdfs://``, ``s3://``, ``file://``...) or a local or mounted path."""
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def side_by_side(action: Callable, items: list) -> list:
    """``action`` of each of ``items``, many at a time: a poll waits for storage, not
    for the sum of all files' answers."""
    if not items:
        return []
    with ThreadPoolExecutor(min(OPEN_AT_ONCE, len(items))) as pool:
        return list(pool.map(action, items))


def _complete_end(f, size: int) -> int:
    """Position after the last newline byte of the first ``size`` bytes of
    the open file ``f`` (0 when there is none)."""
    pos = size
    while pos > 0:
        start = max(0, pos - TAIL_BLOCK)
        f.seek(start)
        block = f.read(pos - start)
        i = block.rfind(b"\n")
        if i >= 0:
            return start + i + 1
        pos = start
    return 0


def _head(f) -> str:
    """Fingerprint of the file's first line (at most ``HEAD_BYTES`` bytes),
    which no longer changes once that line is complete."""
    f.seek(0)
    head = f.read(HEAD_BYTES)
    cut = head.find(b"\n")
    return hashlib.sha1(head if cut < 0 else head[:cut + 1]).hexdigest()


def _before(f, end: int) -> str:
    """Fingerprint of the last ``HEAD_BYTES`` bytes before position ``end``."""
    start = max(0, end - HEAD_BYTES)
    f.seek(start)
    return hashlib.sha1(f.read(end - start)).hexdigest()


def _continues(path: str, start: dict, end: dict) -> bool:
    """Whether the file at ``path`` still holds what was read up to ``start``, so
    that only later bytes are new; a replaced file is read from its start."""
    if start["head"] != end["head"] or start["end"] > end["end"]:
        return False
    if "tail" not in start or start["end"] == end["end"]:
        return start.get("tail") in (None, end.get("tail"))
    fs, inner = filesystem(path)
    with fs.open_input_file(inner) as f:
        return _before(f, start["end"]) == start["tail"]


def _decode(raw: bytes) -> str:
    text = raw.decode("utf-8", errors="replace")
    return text[:-1] if text.endswith("\r") else text


class ByteRange(InputPartition):
    def __init__(self, path: str, name: str, start: int, end: int, split_start: int, place: int = 0):
        self.path, self.name, self.place = path, name, place
        self.start, self.end, self.split_start = start, end, split_start


def _lines_from(f, pos: int) -> Iterator[tuple[int, bytes]]:
    """``(start, line)`` for the complete lines of ``f`` from byte ``pos``."""
    f.seek(pos)
    buf = b""
    while True:
        block = f.read(READ_BLOCK)
        if not block:
            return
        buf += block
        cut = 0
        while True:
            i = buf.find(b"\n", cut)
            if i < 0:
                break
            yield pos, buf[cut:i]
            pos += i + 1 - cut
            cut = i + 1
        buf = buf[cut:]


def read_range(part: ByteRange) -> Iterator[tuple[str, int, str]]:
    """Lines starting in ``[start, end)`` of one file; ``split_start`` is the
    start of the whole appended range, which always begins a line."""
    fs, path = filesystem(part.path)
    with fs.open_input_file(path) as f:
        pos = part.start
        if pos > part.split_start:
            # Skip the line that began in the previous split.
            f.seek(pos - 1)
            if f.read(1) != b"\n":
                pos = next((s + len(line) + 1 for s, line in _lines_from(f, pos)), part.end)
        for start, line in _lines_from(f, pos):
            if start >= part.end:
                return
            yield part.name, start, _decode(line)


def read_in_order(part: ByteRange) -> Iterator[tuple[str, int, str, int]]:
    """The lines of :func:`read_range` with their ``arrival``."""
    for name, at, line in read_range(part):
        yield name, at, line, part.place << POSITION_BITS | at


def plan_ranges(folder: str, start: dict, end: dict, max_bytes: int) -> list[ByteRange]:
    """Byte ranges that take every file from offset ``start`` to ``end``."""
    parts: list[ByteRange] = []
    path_of = lambda name: f"{folder.rstrip('/')}/{name}"
    seen = [name for name in end if name in start]
    goes_on = dict(zip(seen, side_by_side(lambda n: _continues(path_of(n), start[n], end[n]), seen)))
    for place, name in enumerate(sorted(end)):
        e, path = end[name], path_of(name)
        begin = start[name]["end"] if goes_on.get(name) else 0
        if begin >= e["end"]:
            continue
        pos = begin
        while pos < e["end"]:
            stop = min(e["end"], pos + max_bytes)
            parts.append(ByteRange(path, name, pos, stop, begin, place))
            pos = stop
    return parts


def with_arrival(options: dict) -> bool:
    return str(options.get("arrival", False)).lower() == "true"


class GrowingLogStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.pattern = options.get("pattern", "*")
        self.max_bytes = int(options.get("maxBytesPerPartition", DEFAULT_PARTITION_BYTES))
        self.with_arrival = with_arrival(options)
        # Size and time of each file at its last opening, and what was found.
        self.known: dict[str, tuple] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        fs, root = filesystem(self.folder)

        def look(info) -> tuple:
            with fs.open_input_file(info.path) as f:
                end = _complete_end(f, info.size)
                return (info.size, info.mtime_ns), {"end": end, "head": _head(f), "tail": _before(f, end)} if end > 0 else None

        files = {i.base_name: i for i in fs.get_file_info(pafs.FileSelector(root))
                 if i.type == pafs.FileType.File and fnmatch.fnmatch(i.base_name, self.pattern)}
        changed = [n for n, i in files.items() if self.known.get(n, (None,))[0] != (i.size, i.mtime_ns)]
        self.known.update(zip(changed, side_by_side(look, [files[n] for n in changed])))
        return {n: self.known[n][1] for n in files if self.known[n][1]}

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        return plan_ranges(self.folder, start, end, self.max_bytes)

    def read(self, partition: ByteRange) -> Iterator[tuple]:
        return read_in_order(partition) if self.with_arrival else read_range(partition)

    def commit(self, end: dict) -> None:
        pass


class GrowingLogBatchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.stream = GrowingLogStreamReader(options)

    def partitions(self) -> list[ByteRange]:
        return self.stream.partitions({}, self.stream.latestOffset())

    def read(self, partition: ByteRange) -> Iterator[tuple]:
        return self.stream.read(partition)


class GrowingLogSource(DataSource):
    """``spark.readStream.format("growing_log").option("path", folder)``:
    complete lines of the folder's files with their byte position.  Options:
    ``pattern`` (file name glob), ``maxBytesPerPartition`` and ``arrival``: if true, a
    column of this name orders the lines of one read, given that files are named in
    the order in which they are written, as rotated logs are."""

    @classmethod
    def name(cls) -> str:
        return "growing_log"

    def schema(self) -> StructType:
        return StructType([*SCHEMA, StructField("arrival", LongType())]) if with_arrival(self.options) else SCHEMA

    def reader(self, schema: StructType) -> GrowingLogBatchReader:
        return GrowingLogBatchReader(self.options)

    def streamReader(self, schema: StructType) -> GrowingLogStreamReader:
        return GrowingLogStreamReader(self.options)


def register(spark) -> None:
    """Make the ``growing_log`` format available to ``spark``."""
    spark.dataSource.register(GrowingLogSource)
