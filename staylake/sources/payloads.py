"""Payload operations with no built-in Spark expression: gzip decompression and writing to files.

Both run on executors and stream the content, so a file is never fully decompressed in memory.
"""

import gzip
import io
import re
import shutil
import sys
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 2**20
GZIP_MAGIC = b"\x1f\x8b"

# Appended to compressed copies because Spark parses a whitespace-only last line as a record unless
# it ends with a newline.
COMPRESSED_LINE_END = gzip.compress(b"\n", mtime=0)

CONTENT_TYPE = pa.struct(
    {
        "csv_bytes": pa.int64(),
        "header": pa.list_(pa.string()),
        "has_records": pa.bool_(),
    }
)

_HEADER_CELL = re.compile(r'[ \t]*(?:"((?:[^"]|"")*)"|([^,\n]*?))[ \t\r]*(,|\n|\Z)')


def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``payload`` with ``content`` metadata, or null if it is not complete, valid gzip."""
    for batch in batches:
        metadata = pa.array(
            [_inspect_payload(payload) for payload in batch["payload"]], CONTENT_TYPE
        )
        yield batch.drop_columns(["payload"]).append_column("content", metadata)


def save_batches(
    batches: Iterator[pa.RecordBatch], folder_uri: str, unpack: bool
) -> Iterator[pa.RecordBatch]:
    """Write each ``payload`` to its ``source_file`` path. Task retries are idempotent."""
    fs, base_dir = FileSystem.from_uri(re.sub("^s3a:", "s3:", folder_uri))
    for batch in batches:
        for relative_path, payload in zip(
            batch["source_file"].to_pylist(), batch["payload"]
        ):
            temp_path = f"{base_dir}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                if unpack:
                    shutil.copyfileobj(_open_gzip_stream(payload), stream, CHUNK_BYTES)
                else:
                    stream.writelines([payload.as_buffer(), COMPRESSED_LINE_END])
            fs.create_dir(f"{base_dir}/{relative_path}".rpartition("/")[0])
            fs.move(temp_path, f"{base_dir}/{relative_path}")
        yield batch.select(["source_file"])


def _open_gzip_stream(payload: pa.BinaryScalar) -> io.BufferedReader:
    return io.BufferedReader(pa.input_stream(payload.as_buffer(), compression="gzip"))


def _inspect_payload(payload: pa.BinaryScalar) -> dict | None:
    if not payload.is_valid or payload.as_buffer()[:2].to_pybytes() != GZIP_MAGIC:
        return None
    csv_bytes = 0
    quote_count = 0
    raw_header = bytearray()
    has_records = False
    try:
        with _open_gzip_stream(payload) as stream:
            for line in stream:
                csv_bytes += len(line)
                quote_count += line.count(b'"')
                raw_header += (
                    line if raw_header else line.removeprefix(BOM_UTF8).lstrip()
                )
                if raw_header and quote_count % 2 == 0:
                    break
            while chunk := stream.read1(CHUNK_BYTES):
                csv_bytes += len(chunk)
                has_records = has_records or not chunk.isspace()
    except OSError:
        return None
    header = _parse_header(raw_header.decode(errors="replace"))
    return {"csv_bytes": csv_bytes, "header": header, "has_records": has_records}


def _parse_header(record: str) -> list[str | None]:
    column_names = []
    for quoted, unquoted, delimiter in _HEADER_CELL.findall(record):
        column_names.append(quoted.replace('""', '"') or unquoted or None)
        if delimiter != ",":
            break
    return column_names
