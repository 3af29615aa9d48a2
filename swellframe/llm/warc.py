"""Read and write WARC files (ISO 28500) on any file system that Spark supports.

Each record is a row with the header fields ``record_id``, ``record_type``, ``date``,
``target_uri``, ``concurrent_to`` (a list), ``refers_to``, ``profile``, ``payload_digest`` and
``content_type``. Its content block is split into ``http_head`` and ``payload``.
"""

import gzip
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from swellframe.llm.batches import SLICE_BYTES, iter_slices
from swellframe.operators.frames import conform_to_schema
from swellframe.sources.files import Folder

# Maps column names to standard WARC header field names.
_HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_CONCURRENT_TO = "WARC-Concurrent-To"
_BLANK_LINE = b"\r\n\r\n"
_MAGIC = b"WARC/1."
_MAX_LENGTH_DIGITS = 64

_RECORD_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_HEADER_NAMES, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)
RECORD_SCHEMA = from_arrow_schema(_RECORD_ARROW_SCHEMA)


def hex_to_base32(hex_digest: Column) -> Column:
    """Convert a 160-bit hex digest to the upper-case Base32 used in WARC headers."""
    groups = (
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_warc(records: DataFrame, path: str, records_per_file: int = 30_000) -> None:
    """Write records to a new directory as ``.warc.gz`` files, with one gzip member per record.

    Null and missing fields are omitted, a null payload is written as empty, and line breaks in
    fields become spaces. Spark's writer commits the files, so task retries leave no duplicates.
    """
    records = conform_to_schema(records, RECORD_SCHEMA)
    empty_bytes = F.lit(b"")
    blank_line = F.lit(_BLANK_LINE)
    block = F.concat(
        F.coalesce(F.concat("http_head", blank_line), empty_bytes),
        F.coalesce("payload", empty_bytes),
    )
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *(
            _format_header_field(name, F.col(column))
            for column, name in _HEADER_NAMES.items()
        ),
        F.transform(
            "concurrent_to",
            lambda record_id: _format_header_field(_CONCURRENT_TO, record_id),
        ),
        _format_header_field("Content-Length", F.length("block").cast("string")),
    )
    record_bytes = F.concat(header.cast("binary"), blank_line, "block", blank_line)
    serialized = records.withColumn("block", block).select(record_bytes.alias("record"))
    members = serialized.mapInArrow(_compress, "member binary")
    # The text writer passes bytes through, and its line separator supplies each member's last byte.
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )
    folder = Folder(records.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all records from the ``.warc.gz`` and ``.warc`` files at ``path``.

    Compressed files are streamed, so a task holds only one batch of records; uncompressed files are
    loaded in full. Nothing is dropped silently: truncated records, records with a missing or
    incorrect length, and bytes outside any record each produce a row with the error in ``fault``.
    Parsing then resumes at the next record.
    """

    def build_reader(pattern: str) -> DataFrameReader:
        return spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)

    compressed = build_reader("*.warc.gz").text(path, lineSep=_BLANK_LINE.decode())
    uncompressed = build_reader("*.warc").load(path, "binaryFile")
    return (
        compressed.select(
            F.xxhash64("_metadata.file_path"), F.col("value").cast("binary")
        )
        .union(uncompressed.select(F.xxhash64("path"), "content"))
        .toDF("file", "chunk")
        .mapInArrow(_parse_files, RECORD_SCHEMA)
    )


def _format_header_field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, "[\r\n]", " "))


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compress_record(record: bytes) -> bytes:
        # Strip the trailing zero byte, which the writer restores. A gzip member ends with the high
        # byte of its uncompressed size, so append an empty member first if that byte is nonzero.
        member = zlib.compress(record, level=3, wbits=31)
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    for records in iter_slices(batch.column(0) for batch in batches):
        members = [compress_record(record) for record in records.to_pylist()]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    buffer, buffered_bytes = [], 0
    for _, chunks in groupby(rows, key=itemgetter(0)):
        for record in _parse_records(
            segment for _, chunk in chunks for segment in chunk.split(_BLANK_LINE)
        ):
            buffer.append(record)
            buffered_bytes += len(record["payload"]) + 1_000
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_ARROW_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_ARROW_SCHEMA)


def _parse_records(segments: Iterator[bytes]) -> Iterable[dict]:
    """Parse the records of one file from its blank-line-delimited segments."""
    pushback: list[bytes] = []

    def read_segment() -> bytes | None:
        return pushback.pop() if pushback else next(segments, None)

    for segment in iter(read_segment, None):
        leading_bytes, magic, header = segment.partition(_MAGIC)
        if leading_bytes.strip():
            yield {"payload": leading_bytes, "fault": "not a record"}
        if not magic:
            continue
        fields = _parse_header_fields(header)
        fields_by_name = dict(reversed(fields))
        record = {
            column: fields_by_name.get(name.lower())
            for column, name in _HEADER_NAMES.items()
        }
        record["concurrent_to"] = [
            value for name, value in fields if name == _CONCURRENT_TO.lower()
        ]
        content_length = fields_by_name.get("content-length", "")
        if not content_length.isdecimal() or len(content_length) > _MAX_LENGTH_DIGITS:
            yield {**record, "payload": b"", "fault": "no length"}
            continue

        record["payload"], record["fault"], remainder = _read_block(
            read_segment, int(content_length)
        )
        pushback += reversed(remainder.split(_BLANK_LINE))
        if (record["content_type"] or "").startswith("application/http"):
            record["http_head"], _, record["payload"] = record["payload"].partition(
                _BLANK_LINE
            )
        yield record


def _read_block(
    read_segment: Callable[[], bytes | None], length: int
) -> tuple[bytes, str | None, bytes]:
    """Read a content block and return it with its parse error, if any, and the unconsumed bytes.

    If no record ends at the declared ``length``, the block ends at the next apparent record start.
    """
    segments, bytes_read = [], -len(_BLANK_LINE)
    while bytes_read < length and (segment := read_segment()) is not None:
        segments.append(segment)
        bytes_read += len(_BLANK_LINE) + len(segment)
    data = _BLANK_LINE.join(segments)
    remainder = data[length:]
    if len(data) < length:
        error = "cut off"
    elif remainder.startswith(_BLANK_LINE) or remainder.lstrip()[: len(_MAGIC)] in (
        b"",
        _MAGIC,
    ):
        return data[:length], None, remainder
    else:
        error = "wrong length"
    block, delimiter, rest = data.partition(_BLANK_LINE + _MAGIC)
    return block, error, delimiter + rest


def _parse_header_fields(header: bytes) -> list[tuple[str, str]]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return [(name.lower(), value.strip()) for name, _, value in lines]
