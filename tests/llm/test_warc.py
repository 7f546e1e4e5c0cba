import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest

from martshift.llm import warc
from tests.llm.corpora import with_clashing_columns

DATE = "2025-01-02T03:04:05Z"


def make_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:n:{record_id}>\r\nCONTENT-LENGTH: {len(block)}"
    return b"\r\n\r\n".join([header.encode(), block, b""])


def make_paths_df(spark, *paths: Path | None):
    return spark.createDataFrame(
        [(path and str(path),) for path in paths], "path string"
    )


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    blocks = [
        b"",
        b"plain",
        make_record(9, b"looks like a record"),
        bytes(range(256)) * 10_000,
    ]
    records = [make_record(record_id, block) for record_id, block in enumerate(blocks)]
    warc_bytes = b"".join(records)
    (tmp_path / "one.gz").write_bytes(gzip.compress(warc_bytes))
    (tmp_path / "cut anywhere.gz").write_bytes(
        gzip.compress(warc_bytes[:50]) + gzip.compress(warc_bytes[50:])
    )
    sources = make_paths_df(spark, *tmp_path.iterdir(), tmp_path / "one.gz", None)
    normalised = warc.normalise(sources, str(tmp_path / "out 100%"))
    assert [row.n_records for row in normalised.collect()] == [4, 4]
    index = warc.read_index(normalised)
    entries = sorted(index.collect())
    members = [
        to_local_path(entry.path).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        for entry in entries
    ]
    assert list(map(gzip.decompress, members)) == records * 2
    assert b"".join(members[:4]) == to_local_path(entries[0].path).read_bytes()
    fetched = warc.read_records(index.where("record_id = '<urn:n:2>'")).collect()
    assert [row.payload for row in fetched] == [blocks[2]] * 2


# Synthetic corruption cases: truncated gzip stream, truncated record, truncated header and non-WARC content.
VALID_RECORD = make_record(1, b"xyz")
CORRUPT_ARCHIVES = [
    gzip.compress(VALID_RECORD)[:-9],
    *map(gzip.compress, [VALID_RECORD[:-6], b"WARC/1.0\r\n", b"?"]),
]


@pytest.mark.parametrize("content", CORRUPT_ARCHIVES, ids=range(len(CORRUPT_ARCHIVES)))
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "bad.gz").write_bytes(content)
    with pytest.raises(Exception, match="bad.gz is no complete"):
        warc.normalise(make_paths_df(spark, tmp_path / "bad.gz"), str(tmp_path / "out"))


def round_trip(spark, folder: Path, rows: list) -> list:
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    ).coalesce(2)
    archives = warc.write_archives(
        pages, str(folder / "written"), DATE, file_bytes=2000
    )
    return warc.read_records(
        warc.read_index(warc.normalise(archives, str(folder / "seekable")))
    ).collect()


def test_pages_round_trip_with_large_duplicates_as_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "\r\n\r\n" + "s" * 995
    responses = [
        (7, large_html),
        (7, large_html),
        (3, small_html),
        (4, small_html),
        (5, None),
        (-6, ""),
    ]
    revisits = [(1, large_html), (None, large_html)]
    # Synthetic URL that attempts CRLF header injection.
    url = "http://a.example/é\r\nX: y"
    actual = round_trip(
        spark,
        tmp_path,
        [(page_id, page_id and url, html) for page_id, html in responses + revisits],
    )
    expected = []
    for record_type, pages in {"response": responses, "revisit": revisits}.items():
        for page_id, html in pages:
            payload = (html or "").encode()
            content = payload if record_type == "response" else None
            expected.append(
                (
                    record_type,
                    page_id,
                    content,
                    len(payload),
                    hashlib.sha1(payload).hexdigest(),
                )
            )
    assert Counter((*row[1:3], *row[5:]) for row in actual) == Counter(expected)
    page_id_by_record = {row.record_id: row.page_id for row in actual}
    assert [
        page_id_by_record[row.refers_to_record]
        for row in actual
        if row.refers_to_record
    ] == [7, 7]
    assert {row.url for row in actual} == {
        "http://a.example/%C3%A9%0D%0AX:%20y",
        "about:blank",
    }


def test_empty_table(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == []
