"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import gzip
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest

from fiscalign.llm.warc import read_archives, write_archives
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import assert_same_rows

PAGES = [
    (n, f"https://{'hot' if n % 3 else n}.example/", f"<p>{generate_text(n % 100)}</p>")
    for n in range(150)
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    ).cache()


def archives(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, at_scale, tmp_path
):
    first_dir = tmp_path / "first run"
    second_dir = tmp_path / "second"
    manifest = write_archives(
        make_pages_df(spark, PAGES), str(first_dir), max_file_bytes=8000, min_shards=3
    ).collect()
    write_archives(
        make_pages_df(at_scale, PAGES[::-1]).repartition(5),
        str(second_dir),
        max_file_bytes=8000,
        min_shards=3,
    )
    files = archives(first_dir)
    assert files == archives(second_dir)
    assert {row.file: row.n_bytes for row in manifest} == {
        name: len(content) for name, content in files.items()
    }
    assert (
        len({name[:11] for name in files}) == 3 < len(files)
        and max(map(len, files.values())) <= 8000
    )
    lines = gzip.decompress(b"".join(files.values())).decode().split("\r\n")
    written_page_ids = [
        int(line.split()[1]) for line in lines if line.startswith("Page-ID")
    ]
    assert written_page_ids == [
        page_id for _, page_id in sorted((url, page_id) for page_id, url, _ in PAGES)
    ]
    record_ids = {
        line.split()[1] for line in lines if line.startswith("WARC-Record-ID:")
    }
    referenced_ids = {
        line.split()[1] for line in lines if line.startswith("WARC-Refers-To:")
    }
    assert (
        len(record_ids) == 150
        and len(referenced_ids) == 50
        and referenced_ids < record_ids
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    adversarial_html = "é😀\r\n\r\nWARC/1.1\r\n\x00"
    long_html = generate_text(1, 800_000)
    rows = [
        (2, "a", None),
        (1, None, ""),
        (None, "b", ""),
        (3, "c\r\nX: é", adversarial_html),
        (4, "d", long_html),
    ]
    rows += [(5, "e", "twice")] * 2 + [(5, "e", adversarial_html)]
    write_archives(make_pages_df(spark, rows), str(tmp_path), max_file_bytes=1000)
    records = read_archives(spark, str(tmp_path)).collect()
    expected = [(2, "a", "", 1), (1, "about:blank", "", None), (None, "b", "", 1)]
    expected += [
        (3, "c%0D%0AX:%20%C3%A9", adversarial_html, None),
        (4, "d", long_html, None),
    ]
    expected += [
        (5, "e", "twice", None),
        (5, "e", "twice", 5),
        (5, "e", adversarial_html, 3),
    ]

    def make_record(page_id, url, html, refers_to):
        record_type, payload = (
            ("revisit", None) if refers_to else ("response", html.encode())
        )
        digest = b32encode(sha1(html.encode()).digest()).decode()
        return page_id, url, record_type, refers_to, len(html.encode()), digest, payload

    assert len({row.record_id for row in records}) == len(rows)
    assert_same_rows(
        [(*row[:2], *row[3:7], row.payload) for row in records],
        [make_record(*row) for row in expected],
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")]
    write_archives(make_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=4)
    assert read_archives(spark, str(tmp_path)).where("record_type = 'revisit'").select(
        "page_id"
    ).collect() == [(4,)]


def test_reads_only_files_in_manifest_and_detects_corruption(spark, tmp_path):
    # Simulate partial files left by an interrupted run.
    for name in (
        "_draft-0.open",
        "part-000000-00000.warc.gz",
        "part-999999-00000.warc.gz",
    ):
        (tmp_path / name).write_bytes(b"unfinished")
    write_archives(make_pages_df(spark, PAGES), str(tmp_path), min_shards=2)
    assert read_archives(spark, str(tmp_path)).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, PAGES), str(tmp_path))
    (tmp_path / "part-000000-00000.warc.gz").write_bytes(gzip.compress(b""))
    with pytest.raises(Exception, match="does not match the manifest"):
        read_archives(spark, str(tmp_path)).count()


def test_empty_table(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []
