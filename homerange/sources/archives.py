"""Fetched release archives: ZIP bytes to members, and CSV members to rows.

Spark's file readers cannot look inside ZIP archives, so archive bytes
are opened in ``mapInPandas`` tasks with the standard ``zipfile`` and
``csv`` modules. Spark spreads the archives over tasks; each task
streams a member through the CSV reader and hands rows back in bounded
chunks, so a large member never sits in memory as one value. Set
``spark.sql.execution.arrow.maxBytesPerBatch`` so that a batch of
archive rows stays well below executor memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a release CSV, bound by header name whatever their order.
RECORD_COLUMNS = (
    "gadm_id",
    "gadm_name",
    "country",
    "polygon_level",
    "home_to_ping_distance_category",
    "distance_category_ping_fraction",
    "ds",
)

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("member", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in RECORD_COLUMNS]
    + [T.StructField("error", T.StringType())]
)

ROWS_PER_CHUNK = 20_000


def latest_fetch(archives: DataFrame) -> DataFrame:
    """The most recently fetched copy of each archive name.

    ``row_number() = 1`` over a window lets Spark keep one row per name in
    each map task before the shuffle, so repeated fetches of one archive
    do not all travel.
    """
    newest = Window.partitionBy("file_name").orderBy(F.col("fetched_at").desc())
    ranked = archives.select("file_name", "fetched_at", "content").withColumn("_n", F.row_number().over(newest))
    return ranked.filter(F.col("_n") == 1).select("file_name", "content")


def _is_csv(name: str) -> bool:
    return name.lower().endswith(".csv")


def _open_members(content: bytes):
    """ZipFile over archive bytes and its file (non-directory) entries."""
    import io
    import zipfile

    archive = zipfile.ZipFile(io.BytesIO(content))
    return archive, [info for info in archive.infolist() if not info.is_dir()]


def expand_archives(archives: DataFrame) -> DataFrame:
    """One row per file member of the latest fetch of each archive.

    Directory entries are skipped; non-CSV members are listed too. An
    archive that cannot be read gives one row with null member and content
    and the reason in ``error``.
    """

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                try:
                    archive, infos = _open_members(bytes(content))
                    rows = [(name, info.filename, archive.read(info), None) for info in infos]
                except Exception as exc:
                    rows = [(name, None, None, f"{type(exc).__name__}: {exc}")]
                for row in rows:
                    yield pd.DataFrame([row], columns=list(MEMBER_SCHEMA.fieldNames()))

    return latest_fetch(archives).mapInPandas(expand, MEMBER_SCHEMA)


def _csv_records(stream, rows_per_chunk: int) -> Iterator[list[list[str | None]]]:
    """Chunks of records of one CSV member, values bound to the record columns by header."""
    import csv
    import io

    csv.field_size_limit(2**31 - 1)
    text = io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")
    reader = csv.reader(text)
    header = next(reader, None)
    if header is None:
        return
    where = {name: i for i, name in reversed(list(enumerate(header)))}
    picks = [where.get(c) for c in RECORD_COLUMNS]
    chunk: list[list[str | None]] = []
    for record in reader:
        if not record:
            continue
        values = []
        for i in picks:
            value = record[i] if i is not None and i < len(record) else None
            values.append(value if value else None)
        chunk.append(values)
        if len(chunk) >= rows_per_chunk:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def check_archive(content: bytes) -> None:
    """Raise an error unless the bytes are a ZIP archive whose members can all be read."""
    archive, infos = _open_members(content)
    for info in infos:
        with archive.open(info) as stream:
            while stream.read(1 << 20):
                pass


def _read_through(archive, infos, rows_per_chunk: int) -> None:
    """Read every member to its end, so that a damaged archive fails before any of its rows is used."""
    for info in infos:
        with archive.open(info) as stream:
            if _is_csv(info.filename):
                for _ in _csv_records(stream, rows_per_chunk):
                    pass
            else:
                while stream.read(1 << 20):
                    pass


def _member_frame(name, member, values=None, error=None) -> pd.DataFrame:
    columns = list(RECORD_SCHEMA.fieldNames())
    if values is None:
        return pd.DataFrame([[name, member] + [None] * len(RECORD_COLUMNS) + [error]], columns=columns)
    frame = pd.DataFrame(values, columns=list(RECORD_COLUMNS), dtype=object)
    frame.insert(0, "member", member)
    frame.insert(0, "file_name", name)
    frame["error"] = None
    return frame


def archive_records(archives: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Rows of every CSV member of the latest fetch of each archive, as text.

    Each member is streamed from the ZIP through the CSV reader, so no
    decompressed member is held whole. A first pass reads the archive to its
    end: if any member is damaged or is not valid UTF-8 CSV, the archive gives
    one row with ``error`` set and null values, and none of its rows. Other
    rows have a null ``error``. Empty fields are null; every other value is kept verbatim.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                try:
                    archive, infos = _open_members(bytes(content))
                    _read_through(archive, infos, rows_per_chunk)
                except Exception as exc:
                    yield _member_frame(name, None, error=f"{type(exc).__name__}: {exc}")
                    continue
                for info in filter(lambda info: _is_csv(info.filename), infos):
                    with archive.open(info) as stream:
                        for chunk in _csv_records(stream, rows_per_chunk):
                            yield _member_frame(name, info.filename, chunk)

    return latest_fetch(archives).mapInPandas(parse, RECORD_SCHEMA)


def parse_csv_members(archives: DataFrame) -> DataFrame:
    """Text rows of the CSV members of fetched archives, bound to the record columns by header."""
    records = archive_records(archives).filter(F.col("error").isNull())
    return records.select("file_name", "member", *RECORD_COLUMNS)
