"""Tests for WARC archives and fixity checks, using synthetic pages and simulated corruption."""

import gzip
import random
import shutil
from collections import Counter
from datetime import datetime, timezone

import pytest

from lapledger.llm import fixity, warc
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

CRAWLED_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)
PAGE_SCHEMA = "page_id long, url string, html string"
NESTED_WARC_RECORD = "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"

PAGES = [
    *(
        (n, f"https://example.org/{n}", generate_text(random.Random(n), 1500))
        for n in range(200)
    ),
    *((None, None, text) for text in EDGE_CASE_TEXTS),
    *[(300, "https://example.org/a b\r\nContent-Length: 1", NESTED_WARC_RECORD)] * 2,
    (301, "https://example.org/long", generate_text(random.Random(0), 200_000)),
]


def build_warc_record(content: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (
            len(content),
            content,
        )
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = with_conflicting_columns(
        spark.createDataFrame(PAGES, PAGE_SCHEMA), "file", "record_id"
    )
    warc.write_warc(pages_df, str(archive_dir), CRAWLED_AT, file_bytes=1 << 20)
    return archive_dir


@pytest.fixture(scope="module")
def tree(spark, archive):
    return fixity.build_merkle_tree(spark, str(archive))


@pytest.fixture(scope="module")
def records(spark, archive):
    return sorted(warc.read_warc(spark, str(archive)).collect())


@pytest.fixture
def replica(archive, tmp_path):
    return shutil.copytree(archive, tmp_path / "replica")


def corrupt_byte(path, offset):
    content = bytearray(path.read_bytes())
    content[offset] ^= 0xFF
    path.write_bytes(content)


def test_pages_round_trip_through_warc(archive, records):
    contents = Counter(bytes(record.content).decode() for record in records)
    assert contents == Counter(html or "" for _, _, html in PAGES)
    target_uris = {record.target_uri for record in records}
    assert target_uris > {
        "about:blank",
        "https://example.org/a%20b%0D%0AContent-Length:%201",
    }
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive.iterdir()
    )
    assert decompressed.count(b"WARC-Type: resource") == len(PAGES)


def test_root_digest_is_independent_of_row_order_and_partitioning(
    spark, tmp_path, tree
):
    pages_df = spark.createDataFrame(PAGES[::-1], PAGE_SCHEMA).repartition(3)
    warc.write_warc(pages_df, str(tmp_path / "again"), CRAWLED_AT, file_bytes=1 << 20)
    rebuilt_tree = fixity.build_merkle_tree(spark, str(tmp_path / "again"))
    assert fixity.root_digest(rebuilt_tree) == fixity.root_digest(tree)
    assert fixity.diff_merkle_trees(tree, rebuilt_tree).collect() == []
    with pytest.raises(ValueError, match="exists"):
        warc.write_warc(pages_df, str(tmp_path / "again"), CRAWLED_AT)


def test_diff_locates_every_fault_type(spark, tree, records, replica):
    corrupted = records[3]
    mtime_changed = records[20]
    truncated = records[-2]
    missing = records[-1]
    corrupt_byte(replica / corrupted.file, corrupted.offset + corrupted.length // 2)
    corrupt_byte(replica / mtime_changed.file, mtime_changed.offset + 5)
    with open(replica / truncated.file, "r+b") as file:
        file.truncate(truncated.offset + 30)
    (replica / "later").mkdir()
    (replica / "later/stray.warc").write_bytes(build_warc_record(b"stray"))

    replica_tree = fixity.build_merkle_tree(spark, str(replica))
    assert fixity.root_digest(replica_tree) != fixity.root_digest(tree)
    assert {
        row[:4] for row in fixity.diff_merkle_trees(tree, replica_tree).collect()
    } == {
        (corrupted.file, corrupted.offset, "unreadable", corrupted.record_id),
        (mtime_changed.file, mtime_changed.offset, "changed", mtime_changed.record_id),
        (truncated.file, truncated.offset, "unreadable", truncated.record_id),
        (missing.file, missing.offset, "missing", missing.record_id),
        ("later/stray.warc", 0, "extra", None),
    }


def test_diff_traverses_only_corrupted_branch(
    spark, tree, records, replica, monkeypatch
):
    comparison_counts = []
    original_differing = fixity._differing

    def spy_differing(left_df, right_df):
        comparison_counts.append(left_df.count())
        return original_differing(left_df, right_df)

    monkeypatch.setattr(fixity, "_differing", spy_differing)
    corrupt_byte(replica / records[0].file, 40)
    assert (
        fixity.diff_merkle_trees(
            tree, fixity.build_merkle_tree(spark, str(replica))
        ).count()
        == 1
    )
    range_bytes = fixity.RANGE_BYTES[-1]
    records_in_range = [
        r for r in records if r.file == records[0].file and r.offset < range_bytes
    ]
    assert comparison_counts[fixity.FILE] == 1
    assert comparison_counts[fixity.RECORD] == len(records_in_range) < len(records) / 4


def test_reader_resumes_after_corrupt_record_in_uncompressed_file(spark, tmp_path):
    corrupt_record = build_warc_record(b"second").replace(b"Length: 6", b"Length: 9")
    parts = [
        build_warc_record(NESTED_WARC_RECORD.encode()),
        corrupt_record,
        build_warc_record(b"third"),
        b"WARC/1.",
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))
    rows = sorted(warc.read_warc(spark, str(tmp_path)).collect())
    assert [(row.length, row.readable, bytes(row.content)) for row in rows] == [
        (len(parts[0]), True, NESTED_WARC_RECORD.encode()),
        (len(corrupt_record), False, corrupt_record),
        (len(parts[2]), True, b"third"),
        (7, False, b"WARC/1."),
    ]


def test_empty_replica_reports_all_records_missing(spark, tree, output_dir):
    assert warc.write_warc(
        spark.createDataFrame([], PAGE_SCHEMA), output_dir, CRAWLED_AT
    ).isEmpty()
    empty_tree = fixity.build_merkle_tree(spark, output_dir)
    assert fixity.root_digest(empty_tree) is None
    assert fixity.diff_merkle_trees(empty_tree, empty_tree).collect() == []
    fault_counts = Counter(
        row.fault for row in fixity.diff_merkle_trees(tree, empty_tree).collect()
    )
    assert fault_counts == {"missing": len(PAGES)}
