"""The `fixed_records` data source for flat files of fixed-length records without delimiters.

Spark's built-in readers are unsuitable: `binaryFile` loads each file as a single value, and
`binaryRecords` drops record positions, which are the only link between a record and its parent. This
source splits files of any size at record boundaries, derives each record's position from the file
sizes, and transfers records as Arrow buffers to avoid per-record processing in Python.

Read options:
    recordLength   bytes per record (required)
    partialRecord  how to handle a file's truncated last record: `fail` (default), `drop` or `keep`
    positions      whether to add each record's `file_name` and `byte_offset` (default false)
    maxRecords     maximum number of complete records to read (default: all)
    splitBytes     maximum bytes read per task (default 128 MiB)
    minSplits      target number of tasks for smaller tapes (default 1)

The writer takes a `record` column and writes each partition as one file in a new subdirectory, named
by the `subfolder` option. Files become visible only once the tape's manifest lists them, so readers
never see output from failed writes or duplicate task attempts, and overwriting a tape is atomic.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST = "_MANIFEST"
PARTIAL_RECORD_MODES = ("fail", "drop", "keep")
MAX_SPLIT_BYTES = 128 << 20
MIN_SPLIT_BYTES = 4 << 20
BATCH_BYTES = 1 << 20


class FixedRecordDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "fixed_records"

    def schema(self) -> str:
        position_fields = (
            ", file_name string, byte_offset bigint"
            if _positions_enabled(self.options)
            else ""
        )
        return f"ordinal bigint, record binary{position_fields}"

    def reader(self, schema: StructType) -> DataSourceReader:
        return FixedRecordReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return FixedRecordWriter(
            self.options["path"], overwrite, self.options.get("subfolder")
        )


@dataclass
class Split(InputPartition):
    """An input partition covering the byte range [`start`, `end`) of a file.

    `name` identifies the file within the tape, and `first_ordinal` is the ordinal of the record at `start`.
    """

    path: str
    name: str
    start: int
    end: int
    first_ordinal: int


class FixedRecordReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        self.uri = options["path"]
        self.record_length = int(options["recordLength"])
        self.partial_record = options.get("partialRecord", "fail")
        self.positions = _positions_enabled(options)
        self.max_records = int(options.get("maxRecords", sys.maxsize))
        self.split_bytes = int(options.get("splitBytes", MAX_SPLIT_BYTES))
        self.min_splits = int(options.get("minSplits", 1))
        if self.record_length < 1:
            raise ValueError("recordLength must be positive")
        if self.partial_record not in PARTIAL_RECORD_MODES:
            raise ValueError(
                f"partialRecord must be one of {', '.join(PARTIAL_RECORD_MODES)}"
            )

    def partitions(self) -> Sequence[Split]:
        file_system, tape_path = _open_uri(self.uri)
        files = _tape_files(file_system, tape_path)
        target_size = (
            sum(file.size for file in files) // self.min_splits + self.record_length
        )
        split_size = self._in_whole_records(
            min(self.split_bytes, max(target_size, MIN_SPLIT_BYTES))
        )
        splits = []
        ordinal = 0
        remaining_records = self.max_records
        for file in files:
            size = min(
                self._readable_size(file), remaining_records * self.record_length
            )
            remaining_records -= size // self.record_length
            name = (
                file.base_name
                if file.path == tape_path
                else posixpath.relpath(file.path, tape_path)
            )
            for start in range(0, size, split_size):
                end = min(start + split_size, size)
                splits.append(Split(file.path, name, start, end, ordinal))
                ordinal += len(range(start, end, self.record_length))
        return splits

    def read(self, split: Split | None) -> Iterator[pa.RecordBatch]:
        if split is None:
            return
        file_system, _ = _open_uri(self.uri)
        batch_bytes = self._in_whole_records(BATCH_BYTES)
        with file_system.open_input_file(split.path) as file:
            for start in range(split.start, split.end, batch_bytes):
                size = min(batch_bytes, split.end - start)
                file.seek(start)
                data = file.read_buffer(size)
                if data.size < size:
                    raise OSError(
                        f"{split.path} became shorter while it was being read"
                    )
                offsets = np.append(np.arange(0, size, self.record_length), size)
                buffers = [None, pa.py_buffer(offsets.astype(np.int32)), data]
                records = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
                first_ordinal = (
                    split.first_ordinal + (start - split.start) // self.record_length
                )
                columns = {
                    "ordinal": np.arange(first_ordinal, first_ordinal + len(records)),
                    "record": records,
                }
                if self.positions:
                    columns |= {
                        "file_name": pa.repeat(split.name, len(records)),
                        "byte_offset": start + offsets[:-1],
                    }
                yield pa.record_batch(columns)

    def _readable_size(self, file: fs.FileInfo) -> int:
        trailing_bytes = file.size % self.record_length
        if trailing_bytes and self.partial_record == "fail":
            raise ValueError(
                f"{file.path} ends in a partial record: {trailing_bytes} of {self.record_length} bytes"
            )
        return (
            file.size if self.partial_record == "keep" else file.size - trailing_bytes
        )

    def _in_whole_records(self, size: int) -> int:
        return max(size // self.record_length, 1) * self.record_length


@dataclass
class WrittenPart(WriterCommitMessage):
    """A commit message with the task's output file name, or None if its partition was empty."""

    name: str | None


class FixedRecordWriter(DataSourceArrowWriter):
    def __init__(self, uri: str, overwrite: bool, subfolder: str | None = None) -> None:
        self.uri = uri
        self.overwrite = overwrite
        self.subfolder = subfolder or new_subfolder()
        file_system, tape_dir = _open_uri(uri)
        if (
            file_system.get_file_info(f"{tape_dir}/{self.subfolder}").type
            != fs.FileType.NotFound
        ):
            raise FileExistsError(
                f"{tape_dir} already has a subfolder {self.subfolder}"
            )

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenPart:
        buffers = (
            _concat_records(batch["record"]) for batch in batches if batch.num_rows
        )
        first_buffer = next(buffers, None)
        if first_buffer is None:
            return WrittenPart(None)
        task_context = TaskContext.get()
        name = (
            f"part-{task_context.partitionId():08d}-{task_context.taskAttemptId()}.ebc"
        )
        file_system, tape_dir = _open_uri(self.uri)
        file_system.create_dir(f"{tape_dir}/{self.subfolder}")
        with file_system.open_output_stream(
            f"{tape_dir}/{self.subfolder}/{name}"
        ) as file:
            for buffer in chain([first_buffer], buffers):
                file.write(buffer)
        return WrittenPart(name)

    def commit(self, parts: list[WrittenPart]) -> None:
        file_system, tape_dir = _open_uri(self.uri)
        output_dir = f"{tape_dir}/{self.subfolder}"
        file_system.create_dir(output_dir)
        committed_names = {part.name for part in parts if part.name}
        for file in file_system.get_file_info(fs.FileSelector(output_dir)):
            if file.base_name not in committed_names:
                file_system.delete_file(file.path)

        retained_files = [] if self.overwrite else _tape_files(file_system, tape_dir)
        lines = [posixpath.relpath(file.path, tape_dir) for file in retained_files]
        lines += [f"{self.subfolder}/{name}" for name in sorted(committed_names)]
        with file_system.open_output_stream(f"{output_dir}/{MANIFEST}") as manifest:
            manifest.write("".join(f"{line}\n" for line in lines).encode())
        file_system.move(f"{output_dir}/{MANIFEST}", f"{tape_dir}/{MANIFEST}")

    def abort(self, parts: list[WrittenPart | None]) -> None:
        file_system, tape_dir = _open_uri(self.uri)
        output_dir = f"{tape_dir}/{self.subfolder}"
        if file_system.get_file_info(output_dir).type == fs.FileType.Directory:
            file_system.delete_dir(output_dir)


def new_subfolder() -> str:
    """Generate a unique, timestamped subdirectory name that sorts after those of earlier writes."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"


def file_sizes(uri: str) -> list[int]:
    """Return the size in bytes of each tape file without reading its contents."""
    return [file.size for file in _tape_files(*_open_uri(uri))]


def write_file(dir_uri: str, name: str, data: pa.Buffer) -> None:
    """Write a file atomically, so that a retried or interrupted task never exposes partial output."""
    file_system, output_dir = _open_uri(dir_uri)
    temp_path = f"{output_dir}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        file.write(data)
    file_system.move(temp_path, f"{output_dir}/{name}")


def _positions_enabled(options: Mapping[str, str]) -> bool:
    return str(options.get("positions")).lower() == "true"


def _open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    file_system, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return file_system, path.rstrip("/")


def _tape_files(file_system: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    """List a tape's files in order: a single file, the manifest entries, or a directory's files sorted by name."""
    path_info = file_system.get_file_info(path)
    if path_info.is_file:
        return [path_info]
    if not file_system.get_file_info(f"{path}/{MANIFEST}").is_file:
        entries = file_system.get_file_info(fs.FileSelector(path))
        data_files = [
            file
            for file in entries
            if file.is_file and not file.base_name.startswith(("_", "."))
        ]
        return sorted(data_files, key=lambda file: file.base_name)

    with file_system.open_input_stream(f"{path}/{MANIFEST}") as manifest:
        expected_paths = [
            f"{path}/{line}" for line in manifest.read().decode().splitlines()
        ]
    files_by_path = {
        file.path: file
        for file in file_system.get_file_info(fs.FileSelector(path, recursive=True))
    }
    if missing := [
        file_path for file_path in expected_paths if file_path not in files_by_path
    ]:
        raise FileNotFoundError(
            f"the tape lacks {len(missing)} of its files, among them {missing[0]}"
        )
    return [files_by_path[file_path] for file_path in expected_paths]


def _concat_records(records: pa.Array) -> pa.Buffer:
    """Return the concatenated records by slicing Arrow's contiguous data buffer."""
    if records.null_count:
        raise ValueError("a tape cannot hold null records")
    records = records.cast(pa.large_binary())
    _, offsets, data = records.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [records.offset, records.offset + len(records)]
    ]
    return data[start:end]
