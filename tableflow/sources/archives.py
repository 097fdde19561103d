"""Landed files as CSV sources: archives are split so that their members are read in parallel.

An archive is one row of the landing table, and one task would have to inflate
all of its members.  So a first pass only cuts the archive up: each CSV member
becomes a row that holds a small archive of this member alone, its data still
compressed.  These rows are then spread over the cluster, and each is inflated
and parsed by itself.  Archives are recognised by their bytes, whatever the
file is called, and are never extracted to disk.
"""

from __future__ import annotations

import io
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks carry the functions of this module along, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCES_SCHEMA = "path string, member string, form string, content binary"
PLAIN, MEMBER, BROKEN = "plain", "member", "broken"

DAMAGED = (zipfile.BadZipFile, zlib.error, OSError, ValueError, NotImplementedError, EOFError, RuntimeError, struct.error)
# The second signature starts an archive without members.
SIGNATURES = (b"PK\x03\x04", b"PK\x05\x06")
# Members up to this size are inflated once and held; larger ones are checked first and then read as a stream.
HELD_BYTES = 64 << 20
_BATCH_BYTES = 16 << 20


def one_member(data: bytes, info: zipfile.ZipInfo) -> bytes:
    """An archive that holds only this member of ``data``, with its compressed bytes as they are."""
    begin = info.header_offset
    name_size, extra_size = struct.unpack("<HH", data[begin + 26 : begin + 30])
    name = data[begin + 30 : begin + 30 + name_size]
    stored = data[begin : begin + 30 + name_size + extra_size + info.compress_size]
    sizes = (info.CRC, info.compress_size, info.file_size, name_size)
    entry = struct.pack("<4s6H3L5H2L", b"PK\x01\x02", 20, 20, info.flag_bits, info.compress_type, 0, 0, *sizes, 0, 0, 0, 0, 0, 0) + name
    return stored + entry + struct.pack("<4s4H2LH", b"PK\x05\x06", 0, 0, 1, 1, len(entry), len(stored), 0)


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, size = [], 0

    def frame() -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["path", "member", "form", "content"])

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            data = bytes(content) if content is not None else b""
            if data[:4] not in SIGNATURES:
                rows.append((path, None, PLAIN, data if path.endswith(".csv") else b""))
            else:
                try:
                    members = [m for m in zipfile.ZipFile(io.BytesIO(data)).infolist() if not m.is_dir()]
                except DAMAGED:
                    rows.append((path, None, BROKEN, None))
                    continue
                for info in members:
                    try:
                        rows.append((path, info.filename, MEMBER, one_member(data, info) if info.filename.endswith(".csv") else b""))
                    except DAMAGED:
                        rows.append((path, info.filename, BROKEN, None))
                    size += len(rows[-1][3] or b"")
                    if size >= _BATCH_BYTES:
                        yield frame()
                        rows, size = [], 0
            size += len(data)
            if size >= _BATCH_BYTES:
                yield frame()
                rows, size = [], 0
    yield frame()


def split_sources(landed: DataFrame) -> DataFrame:
    """One row for each file that is no archive and for each archive member, spread over the tasks.

    Adaptive execution keeps tasks of less than a megabyte together.

    ``landed`` needs ``path`` and ``content``.  ``content`` of the result is for
    :func:`csv_text`; it is empty where the name does not end in ``.csv``.
    """
    return landed.select("path", "content").mapInPandas(_split, SOURCES_SCHEMA).repartition(F.xxhash64("path", "member"))


def csv_text(form: str, content: bytes | None) -> io.TextIOWrapper | None:
    """The text of a source as a stream, or None if the source is damaged anywhere."""
    if form == BROKEN:
        return None
    raw = io.BytesIO(content)
    if form == MEMBER:
        try:
            archive = zipfile.ZipFile(raw)
            info = archive.infolist()[0]
            if info.file_size <= HELD_BYTES:
                raw = io.BytesIO(archive.read(info))
            else:
                with archive.open(info) as whole:
                    while whole.read(1 << 20):
                        pass
                raw = archive.open(info)
        except DAMAGED:
            return None
    return io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="")


def first_line(text: io.TextIOWrapper) -> str:
    """The next line of ``text`` without its end."""
    line = text.readline()
    line = line[:-1] if line.endswith("\n") else line
    return line[:-1] if line.endswith("\r") else line
