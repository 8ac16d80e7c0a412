"""Test WARC round trips and parsing of hand-built archives. All pages and corruption are synthetic."""

import base64
import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from tallyhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tallyhouse.llm.zstd_frames import read_frames
from tests.compare import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, with_colliding_columns
from tests.samples import frame

PAGE_SCHEMA = "page_id bigint, url string, html string"
SAMPLE_WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"WARC-Target-URI:\r\n  http://example.org/\r\nWARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def build_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, as_if_large, tmp_path, min_revisit_bytes
):
    rng = random.Random(1)
    texts = [f"<html>{' '.join(random_words(rng, 80))}</html>" for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[texts[0]] * 200,
        SAMPLE_WARC_RECORD.decode(),
        " ".join(random_words(rng, 200_000)),
        "a" * 500_000,
    ]
    urls = [None, "", "http://example.org/a b\r\nWARC-Type: x", "http://example.org/ü"]
    rows = [
        (page_id, rng.choice(urls), text)
        for page_id, text in zip(rng.sample(range(-999, 999), len(texts)), texts)
    ]
    rows += [rows[5], (None, None, texts[6])]
    output_dir = str(tmp_path / "my archives%20")
    files_df = write_archives(
        with_colliding_columns(frame(spark, rows, PAGE_SCHEMA)),
        output_dir,
        min_revisit_bytes=min_revisit_bytes,
    )
    assert sum(row.records for row in files_df.collect()) == len(rows)
    assert any(
        file.read_bytes().startswith(b"\x5d\x2a\x4d\x18")
        for file in tmp_path.glob("*/*.warc.zst")
    )

    pages = [(page_id, (text or "").encode()) for page_id, _, text in rows]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(page for page in pages if page[0] is not None)
    }
    expected_records = Counter()
    expected_resolved = Counter()
    for page_id, payload in pages:
        is_revisit = (
            len(payload) >= min_revisit_bytes and max_id_by_payload[payload] != page_id
        )
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected_records[page_id, b"" if is_revisit else payload, None] += 1
        type_and_ref = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        expected_resolved[(page_id, len(payload), digest, *type_and_ref)] += 1
    records_df = read_archives(spark, output_dir, split_bytes=5000)
    assert (
        to_multiset(records_df.select("page_id", "payload", "error"))
        == expected_records
    )
    resolved_df = resolve_revisits(records_df)
    assert (
        to_multiset(
            resolved_df.select(
                "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
            )
        )
        == expected_resolved
    )


@pytest.mark.parametrize("split_bytes", [100, 1 << 20])
def test_corrupt_records_do_not_affect_adjacent_records(spark, tmp_path, split_bytes):
    invalid_records = {
        "not a WARC record": SAMPLE_WARC_RECORD.replace(b"WARC/1.0", b"WARC/9"),
        "malformed header line": SAMPLE_WARC_RECORD.replace(
            b"warc-type:", b"warc type"
        ),
        "malformed warc-date": SAMPLE_WARC_RECORD.replace(b"2020-01", b"Jan"),
        "malformed content-length": SAMPLE_WARC_RECORD.replace(
            b"Content-", b"Content-Length: 5\r\nContent-"
        ),
        "missing warc-target-uri": SAMPLE_WARC_RECORD.replace(b"Target", b"Other"),
        "does not match the block": SAMPLE_WARC_RECORD + SAMPLE_WARC_RECORD,
        "warc-block-digest does not match": SAMPLE_WARC_RECORD.replace(
            b"hello", b"jello"
        ),
        "more than 1000 bytes": bytes(10**7),
    }
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid_frame = compress(SAMPLE_WARC_RECORD)
    invalid_frames = {
        reason: compress(record) for reason, record in invalid_records.items()
    }
    invalid_frames |= {
        "checksum": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        "not a Zstandard frame": b"stray bytes",
    }
    content = (
        valid_frame
        + valid_frame.join(invalid_frames.values())
        + valid_frame
        + valid_frame[:-9]
    )
    (tmp_path / "damaged.warc.zst").write_bytes(content)
    (tmp_path / "empty.warc.zst").write_bytes(b"")

    records_df = read_archives(
        spark, str(tmp_path), max_record_bytes=1000, split_bytes=split_bytes
    )
    records = sorted(
        records_df.withColumn("task", F.spark_partition_id()).collect(),
        key=lambda row: row.offset,
    )
    assert (len({row.task for row in records}) > 1) == (split_bytes < len(content))
    for row in records[::2]:
        assert (row.url, row.payload, content[row.offset :][: row.length]) == (
            "http://example.org/",
            b"hello",
            valid_frame,
        )
    for row, reason in zip(
        records[1::2], [*invalid_frames, "ends within a frame"], strict=True
    ):
        assert reason in row.error and row.payload is None


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary_and_ignores_other_skippable_frames(pack):
    dictionary = zstandard.train_dictionary(
        2000, [SAMPLE_WARC_RECORD + b"%d" % i for i in range(200)]
    )
    record = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(SAMPLE_WARC_RECORD)
    content = (
        build_skippable_frame(0x184D2A5D, pack(dictionary.as_bytes()))
        + record
        + build_skippable_frame(0x184D2A50, record)
        + record
    )
    assert [
        result.content for result in read_frames(pa.BufferReader(content), 10_000)
    ] == [SAMPLE_WARC_RECORD, SAMPLE_WARC_RECORD]
    assert [
        "Dictionary" in result.error
        for result in read_frames(pa.BufferReader(record), 10_000)
    ] == [True]


def test_empty_input(spark, tmp_path):
    assert write_archives(
        frame(spark, [], PAGE_SCHEMA), str(tmp_path / "none")
    ).isEmpty()
    assert resolve_revisits(read_archives(spark, str(tmp_path / "none"))).isEmpty()
