"""Read and write Zstandard-compressed WARC 1.1 web archives (ISO 28500).

A `.warc.zst` file may start with a skippable frame containing an optionally compressed dictionary. Each record is
then stored in its own frame, so it can be decoded independently from its offset. Other skippable frames are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.files import create_file, create_output_folder, open_file
from tallyhouse.llm.tasks import ship_package, split_batches
from tallyhouse.llm.words import text_or_empty
from tallyhouse.llm.zstd_frames import (
    DICTIONARY_MAGIC,
    Frame,
    read_frames,
    find_split_points,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_id string, record_type string, date string, url string, "
    "page_id bigint, refers_to string, payload_digest string, http_headers string, payload binary, error string"
)

_BATCH_BYTES = 8 << 20
_TRAINING_BYTES = 2 << 20
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*(.*)", re.DOTALL)
# Headers required in every record, and the patterns their values must match.
_REQUIRED_HEADER_PATTERNS = {
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-type": re.compile(r"\S+"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}


def read_archives(
    spark: SparkSession,
    location: str,
    max_record_bytes: int = 1 << 30,
    split_bytes: int = 64 << 20,
) -> DataFrame:
    """Recursively read the `*.warc.zst` files at `location`, returning one `RECORD_SCHEMA` row per frame.

    Tasks stream frame-aligned splits of about `split_bytes`. `payload` is the record block without its HTTP headers.
    A frame that is corrupt, truncated or larger than `max_record_bytes`, or whose record has an invalid header, length
    or digest, produces a row with only `file`, `offset`, `length` and `error` set. Reading resumes at the next frame.
    """
    ship_package(spark)
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as file:
                offsets = find_split_points(file, split_bytes)
            yield pa.record_batch(
                {
                    "path": [path] * (len(offsets) - 1),
                    "start": offsets[:-1],
                    "stop": offsets[1:],
                }
            )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, start, stop in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            with open_file(path) as file:
                for frame in read_frames(file, max_record_bytes, start, stop):
                    rows.append(
                        {"file": path, "offset": frame.offset, "length": frame.length}
                        | _parse_frame(frame)
                    )
                    buffered_bytes += len(frame.content) + len(path)
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    splits = (
        reader.load(location)
        .select("path")
        .mapInArrow(plan_splits, "path string, start bigint, stop bigint")
    )
    return splits.repartition(shuffle_partitions(spark)).mapInArrow(read_splits, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return record metadata, with each revisit's `payload_bytes` taken from the response it references.

    `refers_to` is replaced with that response's `page_id`. Both are null if the response is not in `records`.
    """
    payload_size = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    metadata = materialize(
        records.select("*", payload_size).drop("payload", "http_headers")
    )
    responses = (
        metadata.where("record_type = 'response'")
        .join(
            metadata.select(F.col("refers_to").alias("record_id")).distinct(),
            "record_id",
            "semi",
        )
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(
            F.max("page_id").alias("original_page"),
            F.max("payload_bytes").alias("original_bytes"),
        )
    )
    full_size = F.when(
        F.col("record_type") == "revisit", F.col("original_bytes")
    ).otherwise(F.col("payload_bytes"))
    resolved_cols = {"payload_bytes": full_size, "refers_to": F.col("original_page")}
    return (
        lookup_join(metadata, responses, "refers_to")
        .withColumns(resolved_cols)
        .select(metadata.columns)
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    level: int = 3,
    dictionary_bytes: int = 64 << 10,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to `output_dir`, which must not exist yet.

    Returns each `file` with its `records` count. Identical payloads of at least `min_revisit_bytes` are deduplicated:
    the highest `page_id` is written as the response and the rest as revisits, with one URL chosen on a tie.
    Null `html` becomes an empty payload, a missing URL becomes `about:blank`, and null IDs sort lowest. Duplicate
    rows are treated as the same capture and produce identical records. Each file's compression dictionary is trained
    on its first records.
    """
    spark = pages.sparkSession
    ship_package(spark)
    location = create_output_folder(spark, output_dir)
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    ).withColumn("record_id", _record_uuid())
    latest = F.max(F.struct("page_id", "record_id", "url"))
    originals = (
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.count("*").alias("copies"),
            latest["record_id"].alias("original"),
            latest["url"].alias("original_url"),
        )
        .where("copies > 1")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "payload", _TRAINING_BYTES)
        record_chunks = (
            [_serialize_record(capture, date) for capture in chunk.to_pylist()]
            for chunk in chunks
        )
        first_chunk = next(record_chunks, None)
        if first_chunk is None:
            return
        dictionary = _train_dictionary(first_chunk, dictionary_bytes, level)
        compressor = zstandard.ZstdCompressor(
            level=level, dict_data=dictionary, write_checksum=True
        )
        file_name = f"part-{TaskContext.get().partitionId():08d}.warc.zst"
        record_count = 0
        with create_file(location, file_name) as file:
            if dictionary:
                compressed_dict = zstandard.compress(dictionary.as_bytes())
                file.write(
                    struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict))
                    + compressed_dict
                )
            for record_count, record in enumerate(
                chain(first_chunk, chain.from_iterable(record_chunks)), 1
            ):
                file.write(compressor.compress(record))
        yield pa.record_batch(
            {"file": [f"{location}/{file_name}"], "records": [record_count]}
        )

    return materialize(
        lookup_join(captures, originals, "content").mapInArrow(
            write_partition, "file string, records bigint"
        )
    )


def _record_uuid() -> Column:
    """Derive a deterministic UUIDv8 from the capture so that task retries write the same IDs."""
    digest = F.sha2(F.to_json(F.struct("page_id", "url", "content")), 256)
    return F.regexp_replace(
        digest, r"(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _train_dictionary(
    records: list[bytes], size: int, level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on `records`, or return None if there are too few samples."""
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8, level=level)
    except zstandard.ZstdError:
        return None


def _escape_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _serialize_record(capture: dict, date: str) -> bytes:
    payload = capture["payload"]
    is_revisit = capture["original"] not in (None, capture["record_id"])
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = capture["original"]
        fields["WARC-Refers-To-Target-URI"] = _escape_uri(capture["original_url"])
        fields["WARC-Refers-To-Date"] = date
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_frame(frame: Frame) -> dict:
    try:
        return {"error": frame.error} if frame.error else _parse_record(frame.content)
    except ValueError as error:
        return {"error": str(error)}


def _parse_record(record: bytes) -> dict:
    """Parse a WARC record into column values, raising a descriptive ValueError if it is invalid."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    fields = _parse_headers(raw_headers)
    block = body[: -len(_BLANK_LINE)]
    record_type = fields["warc-type"]
    if len(block) != int(fields["content-length"]) or not body.endswith(_BLANK_LINE):
        raise ValueError("content-length does not match the block")
    if record_type not in ("warcinfo", "metadata") and "warc-target-uri" not in fields:
        raise ValueError("missing warc-target-uri")
    if record_type == "revisit" and "warc-profile" not in fields:
        raise ValueError("missing warc-profile")
    http_headers, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = raw_http_headers.decode("latin-1")
    _verify_digest(fields, "warc-block-digest", block)
    if (
        record_type != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        _verify_digest(fields, "warc-payload-digest", payload)
    page_id = (
        int(fields["warc-page-id"])
        if re.fullmatch(r"-?[0-9]{1,19}", fields.get("warc-page-id", ""))
        else None
    )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": record_type,
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": (
            page_id if page_id is not None and -(1 << 63) <= page_id < 1 << 63 else None
        ),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "http_headers": http_headers,
        "payload": payload,
    }


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("not a WARC record")
    matches = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(matches):
        raise ValueError("malformed header line")
    names = [match[1].lower() for match in matches]
    fields = {name: match[2].rstrip(" \t") for name, match in zip(names, matches)}
    for name, pattern in _REQUIRED_HEADER_PATTERNS.items():
        if names.count(name) != 1 or not pattern.fullmatch(fields[name]):
            raise ValueError(f"missing, repeated or malformed {name}")
    return fields


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ValueError(f"{name} does not match")
