"""Archive reading steps that Spark cannot perform: decompression, decoding and record boundary detection.

This code runs inside tasks and streams each member, so it handles archives of any size. Field parsing
and all later steps are left to Spark. The module is serialized with each task, so executors do not
need the package installed.
"""

import codecs
import hashlib
import io
import lzma
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa

from crewscore.sources.storage import resolve_filesystem

SEPARATORS = {"comma": ",", "semicolon": ";", "tab": "\t"}

# Matches the quoted part of a field in both Python and Java. An unclosed quote matches to the end of the input.
QUOTED = '"(?:[^"]++|"")*+"?'

CHUNK_SIZE = 1 << 20

_NOT_IN_CP1252 = b"\x81\x8d\x8f\x90\x9d"
_FIRST_CELL = rf"(?:\r?\n)*+(?:{QUOTED})?+"

# Exceptions that zipfile and its codecs raise on data they cannot decompress.
_FORMAT_ERRORS = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error)
_DAMAGE = (*_FORMAT_ERRORS, EOFError, OSError, OverflowError, RuntimeError, ValueError)


class StorageError(Exception):
    """A storage read failed. This may be transient, so it fails the task and is never treated as corruption."""


class _StorageFile(io.RawIOBase):
    """File wrapper that raises ``StorageError`` to distinguish read failures from decompression errors."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._size = source.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("an offset points before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._source.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except (OSError, pa.ArrowException) as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


class ArchiveMember(NamedTuple):
    number: int
    entry: zipfile.ZipInfo
    n_bytes: int
    digest: bytes | None
    encoding: str


class Archive:
    """An open, validated ZIP archive. ``problem`` holds the error if the archive or any entry is unreadable."""

    def __init__(self, source: pa.NativeFile, digests: bool = False):
        self.problem = None
        self.members = []
        self._digests = digests
        reader = io.BufferedReader(_StorageFile(source), CHUNK_SIZE)
        try:
            self.zip = zipfile.ZipFile(reader)
            entries = [
                self._check(member_no, entry)
                for member_no, entry in enumerate(self.zip.infolist(), start=1)
            ]
            self.members = [
                member
                for member in entries
                if member.entry.filename.lower().endswith(".csv")
            ]
        except _DAMAGE as error:
            self.problem = f"{type(error).__name__}: {error}"

    def _check(self, member_no: int, entry: zipfile.ZipInfo) -> ArchiveMember:
        digest = hashlib.sha256()
        decoder = codecs.getincrementaldecoder("utf-8")()
        n_bytes, is_utf8, is_cp1252 = 0, True, True
        with self.zip.open(entry) as stream:
            for chunk in chain(iter(lambda: stream.read(CHUNK_SIZE), b""), [b""]):
                n_bytes += len(chunk)
                if self._digests:
                    digest.update(chunk)
                is_cp1252 = is_cp1252 and not any(
                    byte in chunk for byte in _NOT_IN_CP1252
                )
                try:
                    decoder.decode(chunk, final=not chunk)
                except UnicodeDecodeError:
                    is_utf8 = False
        encoding = "utf-8" if is_utf8 else "cp1252" if is_cp1252 else "latin-1"
        return ArchiveMember(
            member_no,
            entry,
            n_bytes,
            digest.digest() if self._digests else None,
            encoding,
        )

    def whole_lines(self, member: ArchiveMember) -> Iterator[str]:
        with io.TextIOWrapper(
            self.zip.open(member.entry), member.encoding, newline="\n"
        ) as reader:
            while chunk := reader.read(CHUNK_SIZE):
                yield chunk + reader.readline()


class CsvText:
    """The dialect and header of a CSV file, with its data records in one or more size-bounded ``blocks``."""

    def __init__(self, chunks: Iterator[str]):
        head = next(chunks, "")
        self.has_bom = head.startswith("\N{BYTE ORDER MARK}")
        head = head.lstrip("\N{BYTE ORDER MARK}")
        while not re.match(rf"{_FIRST_CELL}[^\n]*+\n", head) and (
            next_chunk := next(chunks, "")
        ):
            head += next_chunk
        matching_separators = (
            sep
            for sep in SEPARATORS.values()
            if re.match(rf"{_FIRST_CELL}[^{sep}\n]*+{sep}", head)
        )
        self.separator = next(matching_separators, ",")
        blocks = self._records(chain([head], chunks))
        self.header, *rest = next(blocks, [None])
        self.blocks = chain([rest], blocks)

    def _records(self, chunks: Iterator[str]) -> Iterator[list[str]]:
        record_pattern = re.compile(
            rf'(?:[^"\r\n]++|(?<![^{self.separator}\n]){QUOTED}|"|\r(?!\n))++'
        )
        partial_record = ""
        for chunk in chunks:
            records = record_pattern.findall(partial_record + chunk)
            # Chunks end on line boundaries, so a record ends in a line feed only if it has an unclosed quote.
            partial_record = (
                records.pop() if records and records[-1].endswith("\n") else ""
            )
            if records:
                yield records
        if partial_record:
            yield [partial_record]


def archive_summary(archive: Archive) -> Iterator[dict]:
    if archive.problem:
        yield {"problem": archive.problem}
    else:
        yield {"n_entries": len(archive.zip.infolist()), "n_csv": len(archive.members)}


def member_summaries(archive: Archive) -> Iterator[dict]:
    for member, csv_text, metadata in _iter_csv_members(archive):
        n_rows = sum(map(len, csv_text.blocks))
        yield {
            **metadata,
            **member._asdict(),
            "has_bom": csv_text.has_bom,
            "n_rows": n_rows,
        }


def record_blocks(archive: Archive) -> Iterator[dict]:
    if archive.problem:
        yield {"problem": archive.problem}
    for _, csv_text, metadata in _iter_csv_members(archive):
        first_row_no = 1
        for records in csv_text.blocks:
            yield {**metadata, "first_row_no": first_row_no, "records": records}
            first_row_no += len(records)


def _iter_csv_members(
    archive: Archive,
) -> Iterator[tuple[ArchiveMember, CsvText, dict]]:
    for member in archive.members:
        csv_text = CsvText(archive.whole_lines(member))
        metadata = {"member_no": member.number, "member_name": member.entry.filename}
        yield member, csv_text, {
            **metadata,
            "separator": csv_text.separator,
            "header": csv_text.header,
        }


def read_archives(
    extract: Callable[[Archive], Iterator[dict]],
    digests: bool,
    schema: pa.Schema,
    listing: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``extract`` to each listed archive and yield batches of its rows, including the listing columns."""
    rows, buffered_size = [], 0
    for file in chain.from_iterable(batch.to_pylist() for batch in listing):
        for row in _extract_archive(file["path"], extract, digests):
            rows.append({**file, **row})
            buffered_size += len(file["path"]) + sum(map(len, row.get("records", ())))
            if buffered_size >= CHUNK_SIZE:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _extract_archive(
    uri: str, extract: Callable[[Archive], Iterator[dict]], digests: bool
) -> Iterator[dict]:
    fs, path = resolve_filesystem(uri)
    with fs.open_input_file(path) as source:
        yield from extract(Archive(source, digests))


def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each ``(folder, name, content)`` row to a file atomically, even if the task runs twice."""
    for batch in batches:
        for file in batch.to_pylist():
            if "/" in file["name"] or file["name"] in ("", ".", ".."):
                raise ValueError(f"not a file name: {file['name']!r}")
            fs, folder = resolve_filesystem(file["folder"])
            fs.create_dir(f"{folder}/_pending")
            temp_path = f"{folder}/_pending/{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(file["content"])
            fs.move(temp_path, f"{folder}/{file['name']}")
        yield pa.record_batch({"n_files": [batch.num_rows]})
