"""A landing folder of raw page images as a Spark data source, batch or stream.

Spark's file sources (``binaryFile``, ``text``) leave out zero-length files,
but an empty upload is itself something to report.  This source lists the
folder on the driver, as Spark's file sources do, and the executors read the
bytes, so every file gives one row: ``file_name``, ``path``, ``length``,
``modified_at`` and ``content``.  Names starting with ``_`` or ``.`` are
hidden files and are skipped, as in Spark.

As a stream, each file name is taken in once, whatever the file's time.  A *record*
folder, given as an option beside the query's checkpoint, holds the names taken so far by
the number of the batch that took them; that number is the stream's offset.  A batch
is every name in the folder that the record lacks.  It is written to the record before
Spark hears of the new offset, so a restarted query finds the same files under the same
number.  From time to time the finished batches are put together in one file of digests,
without the names that have left the landing folder.  Files must land complete (write
elsewhere, then move in).

The folder is listed in portions, one for each partition.  Of the files taken before, the driver
keeps 16 bytes each, and of those to read their compressed names, so folders of
millions of files fit its memory.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import json
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from slipyard.session import ship_by_value
from slipyard.sources.fs import resolve

SCHEMA = ("file_name string, path string, length bigint, modified_at timestamp, "
          "content binary")
FORMAT = "slipyard_landing"
FILES_PER_PARTITION = 1024
BATCHES_PER_RECORD_FILE = 16
# Files are handed to Spark in batches of at most so many rows or, if they are large, bytes.
BATCH_ROWS, BATCH_BYTES = 256, 16 << 20


def _list(folder: str) -> Iterator[str]:
    """Names of the visible files in a folder."""
    from pyarrow import fs as pafs
    fs, base = resolve(folder)
    if isinstance(fs, pafs.LocalFileSystem):
        # Read name by name, as PyArrow would hold the facts of all files at once.
        if os.path.isdir(base):
            with os.scandir(base) as entries:
                yield from (e.name for e in entries if e.name[:1] not in ("_", ".") and e.is_file())
        return
    for info in fs.get_file_info(pafs.FileSelector(base, allow_not_found=True, recursive=False)):
        if info.type == pafs.FileType.File and info.base_name[:1] not in ("_", "."):
            yield info.base_name


class _Files(InputPartition):
    """Some files of a folder; their names are kept compressed."""

    def __init__(self, folder: str, names: Iterable[str]):
        super().__init__(None)
        self.folder = folder
        self.names = zlib.compress(json.dumps(list(names)).encode(), 1)

    @property
    def files(self) -> list[tuple[str, str]]:
        """Name and path of each file."""
        return [(name, f"{self.folder}/{name}") for name in json.loads(zlib.decompress(self.names))]


def _read(partition: _Files, folder: str) -> Iterator[pa.RecordBatch]:
    fs, _ = resolve(folder)
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        types = [pa.string(), pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.binary()]
        names = ["file_name", "path", "length", "modified_at", "content"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for name, path in partition.files:
        info = fs.get_file_info(path)
        with fs.open_input_stream(path) as f:
            data = f.read()
        mtime = dt.datetime.fromtimestamp((info.mtime_ns or 0) / 1e9, tz=dt.timezone.utc)
        rows.append((name, path, len(data), mtime, data))
        size += len(data)
        if len(rows) == BATCH_ROWS or size >= BATCH_BYTES:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


class _BatchReader(DataSourceReader):
    def __init__(self, folder: str, per: int):
        self.folder = folder
        self.per = per

    def partitions(self):
        base = resolve(self.folder)[1]
        return [_Files(base, names) for names in batched(_list(self.folder), self.per)] or [_Files(base, [])]

    def read(self, partition):
        return _read(partition, self.folder)


class _Names:
    """A set of names, held as sorted digests of 16 bytes."""

    def __init__(self, digests: bytes = b""):
        self.digests = np.frombuffer(digests, "S16")

    @staticmethod
    def _of(names: Iterable[str]) -> np.ndarray:
        digests = (hashlib.blake2b(n.encode("utf-8", "surrogateescape"), digest_size=16).digest() for n in names)
        return np.frombuffer(b"".join(digests), "S16")

    def held(self, names: Iterable[str]) -> np.ndarray:
        """For each name, whether the set has it."""
        digests = self._of(names)
        if not len(self.digests):
            return np.zeros(len(digests), bool)
        at = np.searchsorted(self.digests, digests)
        return self.digests[np.minimum(at, len(self.digests) - 1)] == digests

    def __contains__(self, name: str) -> bool:
        return bool(self.held([name])[0])

    def add(self, portions: Iterable[Iterable[str]]) -> None:
        self.digests = np.unique(np.concatenate([self.digests, *map(self._of, portions)]))


class _Record:
    """The names taken in, by batch.

    ``<n>.json`` holds the names of batch n, one list of names a line for each partition;
    ``<n>.all`` the digests of the names of all batches up to n.
    """

    def __init__(self, folder: str):
        from pyarrow import fs as pafs
        self.fs, self.base = resolve(folder.rstrip("/"))
        self.fs.create_dir(self.base, recursive=True)
        found = [i.base_name.split(".") for i in self.fs.get_file_info(pafs.FileSelector(self.base))]
        batches = sorted(int(n) for n, kind in found if kind == "json")
        self.whole = max((int(n) for n, kind in found if kind == "all"), default=0)
        self.last = max([self.whole, *batches])
        self.own: list[int] = []
        self.taken = _Names()
        if self.whole:
            with self.fs.open_input_stream(f"{self.base}/{self.whole}.all") as f:
                self.taken = _Names(f.read())
        for n in batches:
            if n > self.whole:
                self.taken.add(self.names(n))

    def names(self, batch: int) -> Iterator[list[str]]:
        """The names of a batch, in the portions that they were listed in."""
        with io.BufferedReader(self.fs.open_input_stream(f"{self.base}/{batch}.json")) as f:
            yield from map(json.loads, f)

    def _write(self, name: str, parts: Iterable[bytes]) -> bool:
        """Writes a file unless it would be empty."""
        parts = iter(parts)
        first = next(parts, None)
        if first is None:
            return False
        # Written under another name first, so that a stop never leaves half a file.
        draft = f"{self.base}/{uuid.uuid4().hex}.draft"
        with self.fs.open_output_stream(draft) as f:
            f.write(first)
            for part in parts:
                f.write(part)
        self.fs.move(draft, f"{self.base}/{name}")
        return True

    def add(self, names: Iterable[str], per: int) -> None:
        """Takes in the names that are new, if any, as the next batch."""
        fresh = (name for some in batched(names, 1 << 14) for name, old in zip(some, self.taken.held(some)) if not old)
        if self._write(f"{self.last + 1}.json", (json.dumps(some).encode() + b"\n" for some in batched(fresh, per))):
            self.last += 1
            self.own.append(self.last)
            self.taken.add(self.names(self.last))

    def put_together(self, upto: int, present: Iterable[str]) -> None:
        """One file for all finished batches; the files of this run that it replaces go."""
        later = _Names()
        for n in range(upto + 1, self.last + 1):
            later.add(self.names(n))
        here = _Names()
        here.add(batched(present, 1 << 14))
        finished = np.setdiff1d(self.taken.digests, later.digests, assume_unique=True)
        finished = np.intersect1d(finished, here.digests, assume_unique=True)
        self._write(f"{upto}.all", [finished.tobytes()])
        self.taken = _Names(np.union1d(finished, later.digests).tobytes())
        self.whole = upto
        for n in self.own:
            if n <= upto:
                self.fs.delete_file(f"{self.base}/{n}.json")
        self.own = [n for n in self.own if n > upto]


class _StreamReader(DataSourceStreamReader):
    def __init__(self, folder: str, per: int, record: str):
        self.folder, self.per, self.folder_of_record = folder, per, record
        self._record: _Record | None = None

    def record(self) -> _Record:
        if self._record is None:
            self._record = _Record(self.folder_of_record)
        return self._record

    def initialOffset(self) -> dict:
        return {"batch": 0}

    def latestOffset(self) -> dict:
        self.record().add(_list(self.folder), self.per)
        return {"batch": self.record().last}

    def partitions(self, start: dict, end: dict):
        base = resolve(self.folder)[1]
        return [_Files(base, names) for n in range(start["batch"] + 1, end["batch"] + 1) for names in self.record().names(n)]

    def read(self, partition):
        return _read(partition, self.folder)

    def commit(self, end: dict) -> None:
        record = self.record()
        if end["batch"] - record.whole >= BATCHES_PER_RECORD_FILE:
            record.put_together(end["batch"], _list(self.folder))


class LandingFiles(DataSource):
    """``spark.read.format("slipyard_landing").load(folder)``, or :func:`read_stream`."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def _folder(self) -> str:
        folder = self.options.get("path")
        if not folder:
            raise ValueError("the landing folder is given as the load() path")
        return folder.rstrip("/")

    def reader(self, schema):
        return _BatchReader(self._folder(), int(self.options.get("filesPerPartition",
                                                                 FILES_PER_PARTITION)))

    def streamReader(self, schema):
        record = self.options.get("record")
        if not record:
            raise ValueError("a landing stream needs the option record: a folder of its own for the names taken in")
        return _StreamReader(self._folder(), int(self.options.get("filesPerPartition", FILES_PER_PARTITION)), record)


def register(spark: SparkSession) -> None:
    """Make the ``slipyard_landing`` format available in this session.

    The source runs in Python workers, including the one that plans a stream.
    Its module is pickled by value, so those workers need only PySpark,
    PyArrow and NumPy, not this package.
    """
    ship_by_value(__name__)
    spark.dataSource.register(LandingFiles)


def read_stream(spark: SparkSession, folder: str, record: str) -> DataFrame:
    """The files landing in ``folder`` as a stream, each taken in once.

    ``record`` is a folder for this query alone, kept as long as its checkpoint.
    """
    register(spark)
    return spark.readStream.format(FORMAT).option("record", record).load(folder)
