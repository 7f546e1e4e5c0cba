"""Web archives (WARC, ISO 28500): write pages, make monolithic files seekable, and fetch records by offset.

A file compressed as a single gzip stream can only be read sequentially. ``normalise`` decompresses it once, writes each
record as a separate gzip member, and lists the members in a sidecar index. This allows random access to records and
lets multiple tasks read one file in parallel.

Tasks open files through PyArrow file systems, so folders must be accessible that way from every executor. Each task
attempt writes to new file names. Only files in the returned table are valid; output of failed attempts is never read.
"""

import base64
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from io import BytesIO
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, urlsplit
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha1

from martshift.llm.frames import map_rows, stored
from martshift.operators.joins import lookup, aggregate_by_key
from martshift.sources.files import Folder

# WARC 1.1 format constants.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_PAGE_ID_HEADER = "X-Page-ID"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20
_INDEX_SCHEMA = "path string, offset long, length long, record_type string, record_id string, url string"


class _Record(NamedTuple):
    head: bytes
    fields: dict[str, str]
    block: Iterator[bytes]


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC records dated ``date`` and return each file's ``path``.

    Each file is a single gzip stream of up to about ``file_bytes`` uncompressed bytes. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a response record and the others get
    revisit records. Null html becomes an empty payload, a null URL becomes ``about:blank``, and a null id sorts lowest.
    Duplicate rows produce duplicate records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    aggregations = {"response_id": F.max("page_id"), "copies": count("*")}
    responses = aggregate_by_key(
        rows.where(F.length("payload") >= min_revisit_bytes), ["digest"], aggregations
    )
    responses = stored(responses.where("copies > 1"), "responses")
    rows = lookup(rows, responses, "digest").select(
        "page_id", "url", "payload", "digest", "response_id"
    )
    write_partition = partial(
        _write_files, Folder(pages.sparkSession, folder).uri, date, file_bytes, level
    )
    return stored(map_rows(rows, write_partition, "path string"), "archives")


def normalise(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite the gzip files at ``path`` into ``folder`` with one member per record and a JSON Lines sidecar index.

    Returns ``source``, ``path``, ``index_path`` and ``n_records`` for each distinct non-null path. Records are streamed
    and copied byte for byte, so neither records nor files need to fit in memory. Multi-member gzip input is supported.
    A truncated or malformed file fails the job with an error that includes its path.
    """
    sources = archives.select("path").dropna().distinct()
    normalise_partition = partial(
        _normalise_files, Folder(archives.sparkSession, folder).uri, level
    )
    schema = "source string, path string, index_path string, n_records long"
    return stored(
        map_rows(_repartition_per_file(sources), normalise_partition, schema),
        "archives",
    )


def read_index(normalised: DataFrame) -> DataFrame:
    """Read the sidecar index entries: ``path``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``."""
    return map_rows(
        _repartition_per_file(normalised.select("path", "index_path")),
        _read_sidecars,
        _INDEX_SCHEMA,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each given index entry by its offset.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload`` (null for a revisit),
    ``refers_to_record``, and the full payload's ``payload_bytes`` and hexadecimal SHA-1 ``payload_digest``. The last
    two are read from the headers for revisit records and computed from the payload otherwise.
    """
    schema = (
        "record_id string, record_type string, page_id long, url string, refers_to_record string, payload binary,"
        " payload_bytes long, payload_digest string"
    )
    return map_rows(index.select("path", "offset", "length"), _fetch_records, schema)


def _repartition_per_file(files: DataFrame) -> DataFrame:
    """Use as many partitions as files, since Spark cannot tell from its size that a row is a whole file's work."""
    return files.repartition(max(1, files.count()))


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a file system and path."""
    if not urlsplit(uri).scheme:
        return pyarrow.fs.LocalFileSystem(), uri
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _open_output(uri: str) -> BinaryIO:
    fs, path = _resolve_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=_CHUNK_BYTES)


def _open_input(uri: str) -> pyarrow.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


def _write_member(file: BinaryIO, chunks: Iterable[bytes], level: int) -> int:
    """Write the chunks as one gzip member and return its compressed length."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return sum(file.write(compressor.compress(chunk)) for chunk in chunks) + file.write(
        compressor.flush()
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_record(date: str, page: tuple) -> bytes:
    page_id, url, payload, digest, response_id = page
    is_revisit = response_id not in (None, page_id)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        _PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(response_id, digest),
        }
    header = "\r\n".join(
        [
            _VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _write_files(
    folder: str, date: str, file_bytes: int, level: int, pages: Iterator[tuple]
) -> Iterator[tuple]:
    records = map(partial(_format_record, date), pages)

    def take_file_records(first_record: bytes) -> Iterator[bytes]:
        size = 0
        for record in chain([first_record], records):
            yield record
            if (size := size + len(record)) >= file_bytes:
                return

    for record in records:
        path = f"{folder}/{uuid4().hex}.warc.gz"
        with _open_output(path) as file:
            _write_member(file, take_file_records(record), level)
        yield (path,)


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase field name."""
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_records(stream: BinaryIO) -> Iterator[_Record]:
    """Yield the records of a decompressed stream. Each block must be consumed before advancing to the next record."""

    def read_block(remaining: int) -> Iterator[bytes]:
        while remaining:
            if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
                raise EOFError("the last record is cut short")
            remaining -= len(chunk)
            yield chunk

    lines = iter(partial(stream.readline, _CHUNK_BYTES), b"")
    for version in filter(bytes.strip, lines):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:40]!r}")
        header_lines = [version]
        while header_lines[-1].rstrip(b"\r\n"):
            header_lines.append(next(lines, b""))
        fields = _fields(header_lines)
        if not header_lines[-1] or not fields.get("content-length", "").isdecimal():
            raise ValueError("a record's header is incomplete")
        yield _Record(
            b"".join(header_lines), fields, read_block(int(fields["content-length"]))
        )


def _normalise_files(
    folder: str, level: int, sources: Iterator[tuple]
) -> Iterator[tuple]:
    for (source,) in sources:
        path = f"{folder}/{uuid4().hex}.warc.gz"
        index_path = f"{path}.idx.gz"
        offset = 0
        n_records = 0
        try:
            with _open_input(source) as compressed, _open_output(
                path
            ) as file, _open_output(index_path) as index_file:
                with gzip.open(compressed) as decompressed, gzip.open(
                    index_file, "wt", level
                ) as sidecar:
                    for n_records, (header, fields, block) in enumerate(
                        _parse_records(decompressed), 1
                    ):
                        length = _write_member(
                            file, chain([header], block, [_BLANK_LINE]), level
                        )
                        entry = {
                            "offset": offset,
                            "length": length,
                            "record_type": fields.get("warc-type"),
                            "record_id": fields.get("warc-record-id"),
                            "url": fields.get("warc-target-uri"),
                        }
                        print(json.dumps(entry), file=sidecar)
                        offset += length
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(
                f"{source} is no complete compressed web archive: {error}"
            ) from error
        yield source, path, index_path, n_records


def _read_sidecars(files: Iterator[tuple]) -> Iterator[tuple]:
    for path, index_path in files:
        with _open_input(index_path) as file, gzip.open(file) as lines:
            yield from ((path, *json.loads(line).values()) for line in lines)


def _fetch_records(entries: Iterator[tuple]) -> Iterator[tuple]:
    for path, file_entries in groupby(entries, itemgetter(0)):
        with _open_input(path) as file:
            for _, offset, length in file_entries:
                record_bytes = zlib.decompress(
                    file.read_at(length, offset), _GZIP_WBITS
                )
                yield _record_to_row(next(_parse_records(BytesIO(record_bytes))))


def _record_to_row(record: _Record) -> tuple:
    get_field = record.fields.get
    http_header = b""
    payload = b"".join(record.block)
    if get_field("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    if get_field("warc-type") == "revisit":
        algorithm, _, digest = get_field("warc-payload-digest", "").partition(":")
        digest = (
            base64.b32decode(digest, casefold=True).hex()
            if (algorithm, len(digest)) == ("sha1", 32)
            else None
        )
        payload_values = (
            None,
            _parse_int(_fields(http_header.splitlines()).get("content-length")),
            digest,
        )
    else:
        payload_values = payload, len(payload), hashlib.sha1(payload).hexdigest()
    page_values = _parse_int(get_field(_PAGE_ID_HEADER.lower())), get_field(
        "warc-target-uri"
    )
    return (
        get_field("warc-record-id"),
        get_field("warc-type"),
        *page_values,
        get_field("warc-refers-to"),
        *payload_values,
    )


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
