"""Test WARC round trips and replica fixity audits, using synthetic pages and simulated corruption."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import shutil
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from shelfscope.llm.fixity import MerkleTree, audit_replica
from shelfscope.llm.queries import fixity_audit
from shelfscope.llm.stored_bytes import LazyFileBytes
from shelfscope.llm.warc import read_warc, write_warc
from tests.llm.corpora import collect_multiset

CAPTURED_AT = datetime(2024, 5, 1, tzinfo=UTC)
PAGES = [
    (f"http://example.org/{i}", random.Random(i).randbytes(3000).hex())
    for i in range(150)
]


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "url string, html string")


def corrupt_byte(path: Path, position: int) -> None:
    data = bytearray(path.read_bytes())
    data[position] ^= 0x10
    path.write_bytes(data)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("warc") / "primary copy"
    assert (
        write_warc(
            make_pages_df(spark, PAGES), str(folder), CAPTURED_AT, file_bytes=350_000
        ).count()
        == 3
    )
    MerkleTree.build(spark, str(folder), f"{folder}-tree")
    return folder


def test_round_trips_edge_case_pages(spark, tmp_path):
    nested_warc = "WARC/1.1\r\nContent-Length: 3\r\n\r\né\r\n\r\n"
    rows = [
        ("http://a/", nested_warc),
        ("http://a/", nested_warc),
        (None, None),
        ("http://b/é\r\nX: y", "long" * 1_000_000),
    ]
    write_warc(
        make_pages_df(spark, rows).selectExpr("*", "1 AS number", "2 AS file"),
        str(tmp_path),
        CAPTURED_AT,
    )
    records_df = read_warc(spark, str(tmp_path)).filter(
        "intact AND record_type = 'resource'"
    )
    assert collect_multiset(records_df.selectExpr("url", "string(content)")) == Counter(
        [*rows[:2], ("about:blank", ""), ("http://b/%C3%A9%0D%0AX:%20y", rows[3][1])]
    )
    for record in records_df.collect():
        compressed = (tmp_path / record.file).read_bytes()[
            record.offset : record.offset + record.length
        ]
        assert gzip.decompress(compressed).endswith(
            b"\r\n\r\n" + record.content + b"\r\n\r\n"
        )
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, rows), str(tmp_path), CAPTURED_AT)


def test_distributes_duplicate_pages_across_files(spark, tmp_path):
    rows = PAGES[:20] + PAGES[20:21] * 200
    files_df = write_warc(
        make_pages_df(spark, rows), str(tmp_path), CAPTURED_AT, file_bytes=200_000
    )
    assert max(file.records for file in files_df.collect()) < 50
    assert collect_multiset(
        read_warc(spark, str(tmp_path)).selectExpr("url", "string(content)")
    ) == Counter(rows)


def test_verifies_digests_in_uncompressed_archives(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Block-Digest: sha1:%b\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    record %= digest
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "a.warc").write_bytes(
        record + record.replace(b"hello", b"jello") + record + record[:30]
    )
    assert collect_multiset(
        read_warc(spark, str(tmp_path)), "file", "offset", "intact"
    ) == Counter(("2024/a.warc", i * len(record), i % 2 == 0) for i in range(4))


def test_lazy_file_bytes_slicing_and_search_match_bytes():
    rng = random.Random(5)
    data = rng.randbytes(50_000)
    lazy_bytes = LazyFileBytes(pa.BufferReader(data), read_ahead=100)
    for start, stop in (rng.choices(range(51_000), k=2) for _ in range(200)):
        assert (
            lazy_bytes[start:stop]
            == b"".join(lazy_bytes.chunks(start, stop))
            == data[start:stop]
        )
    for position in [0, *range(16_370, 16_390), 49_992]:
        assert lazy_bytes.next(data[position : position + 8], 0) == position
    assert lazy_bytes.next(data[:8], 1) == len(data)


def test_reads_large_and_single_member_gzip_files_from_hidden_viewfs_paths(
    spark, mounted, tmp_path
):
    write_warc(make_pages_df(spark, PAGES), f"{mounted}/100% sound", CAPTURED_AT)
    (warc_path,) = (tmp_path / "100% sound").iterdir()
    uncompressed = gzip.decompress(warc_path.read_bytes())
    warc_path.with_name(".hidden").mkdir()
    warc_path.with_name(".hidden").joinpath("whole.warc.gz").write_bytes(
        gzip.compress(uncompressed)
    )
    with warc_path.with_name("_large.warc").open("wb") as large_file:
        large_file.writelines([uncompressed] * 75)
        assert large_file.tell() > 64 << 20
    records_df = read_warc(spark, f"{mounted}/100% sound").selectExpr(
        "file", "intact", "url", "md5(content)"
    )
    assert collect_multiset(records_df) == {
        (file, True, url, hashlib.md5(html.encode()).hexdigest()): copies
        for file, copies in {
            warc_path.name: 1,
            ".hidden/whole.warc.gz": 1,
            "_large.warc": 75,
        }.items()
        for url, html in PAGES
    }


def test_audit_matches_bytewise_comparison(spark, archive, tmp_path):
    primary = Path(shutil.copytree(archive, tmp_path / "primary"))
    rng = random.Random(8)
    uncompressed = gzip.decompress(min(primary.iterdir()).read_bytes())
    (primary / "_b.warc").write_bytes(uncompressed)
    (primary / "whole.warc.gz").write_bytes(gzip.compress(uncompressed, mtime=0))
    replica = Path(shutil.copytree(primary, tmp_path / "replica"))
    for file in sorted(replica.iterdir()) * 3:
        corrupt_byte(file, rng.randrange(file.stat().st_size))
    diffs = {
        (file.name, offset)
        for file in primary.iterdir()
        for offset, (primary_byte, replica_byte) in enumerate(
            zip(file.read_bytes(), (replica / file.name).read_bytes(), strict=True)
        )
        if primary_byte != replica_byte
    }
    diffs_per_finding = [
        {
            (file, offset)
            for file, offset in diffs
            if file == finding.file and 0 <= offset - finding.offset < finding.length
        }
        for finding in fixity_audit(spark, str(primary), str(replica)).collect()
    ]
    assert (
        len(diffs) == 15
        and all(diffs_per_finding)
        and set().union(*diffs_per_finding) == diffs
    )


def test_identical_pages_have_same_root_and_audit_skips_inner_levels(
    spark, archive, tmp_path
):
    write_warc(
        make_pages_df(spark, PAGES[::-1]).repartition(5),
        str(tmp_path),
        CAPTURED_AT,
        file_bytes=350_000,
    )
    primary = MerkleTree.open(spark, f"{archive}-tree")
    replica = MerkleTree.build(spark, str(tmp_path))
    assert primary.root() == replica.root() is not None
    root, *inner_levels, leaves = replica.levels
    unreadable_tree = MerkleTree(
        [
            root,
            *(
                level.filter("assert_true(node IS NULL) IS NULL")
                for level in inner_levels
            ),
            leaves,
        ]
    )
    assert audit_replica(primary, unreadable_tree).isEmpty()


def test_audit_reports_exactly_the_corrupted_and_missing_records(
    spark, archive, tmp_path
):
    replica = Path(shutil.copytree(archive, tmp_path / "replica"))
    records = (
        read_warc(spark, str(archive), with_content=False).orderBy("offset").collect()
    )
    first, second, third = (
        [row for row in records if row.file == path.name]
        for path in sorted(replica.iterdir())
    )
    corrupt_byte(replica / first[0].file, first[3].offset + 500)
    corrupt_byte(replica / first[0].file, first[30].offset)
    corrupt_byte(replica / first[0].file, first[9].offset + 4)
    (replica / second[0].file).write_bytes(
        (archive / second[0].file).read_bytes()[: second[-2].offset + 100]
    )
    (replica / third[0].file).rename(replica / "stray.warc.gz")

    findings_df = audit_replica(
        MerkleTree.open(spark, f"{archive}-tree"), MerkleTree.build(spark, str(replica))
    )
    assert collect_multiset(findings_df, "file", "offset", "url", "finding") == Counter(
        [
            *(
                (row.file, row.offset, row.url, "damaged_in_replica")
                for row in (first[3], first[30], second[-2])
            ),
            (first[9].file, first[9].offset, first[9].url, "different"),
            *(
                (row.file, row.offset, row.url, "missing_in_replica")
                for row in (second[-1], *third)
            ),
            *(
                ("stray.warc.gz", row.offset, row.url, "missing_in_primary")
                for row in third
            ),
        ]
    )


def test_single_bit_flip_changes_one_node_per_level(spark, archive, tmp_path):
    replica = Path(shutil.copytree(archive, tmp_path / "replica"))
    corrupt_byte(min(replica.iterdir()), 100_000)
    intact_tree = MerkleTree.open(spark, f"{archive}-tree")
    corrupted_tree = MerkleTree.build(spark, str(replica))
    for intact_level, corrupted_level in zip(
        intact_tree.levels, corrupted_tree.levels, strict=True
    ):
        assert (
            len(
                collect_multiset(corrupted_level, "node", "sha256")
                - collect_multiset(intact_level, "node", "sha256")
            )
            == 1
        )
    assert collect_multiset(audit_replica(corrupted_tree, intact_tree), "finding") == {
        ("damaged_in_primary",): 1
    }


def test_empty_archive_has_no_root_and_is_missing_all_records(spark, archive, tmp_path):
    assert write_warc(
        make_pages_df(spark, []), str(tmp_path / "none"), CAPTURED_AT
    ).isEmpty()
    empty_tree = MerkleTree.build(spark, str(tmp_path / "none"))
    assert empty_tree.root() is None and audit_replica(empty_tree, empty_tree).isEmpty()
    findings_df = audit_replica(MerkleTree.open(spark, f"{archive}-tree"), empty_tree)
    assert collect_multiset(findings_df, "finding") == {
        ("missing_in_replica",): len(PAGES)
    }
