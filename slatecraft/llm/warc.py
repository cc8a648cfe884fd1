"""Read and write WARC 1.1 archives (ISO 28500) as seekable Zstandard bundles.

An archive is a directory containing `bundles` and an `index`. Each task writes its own bundles. The
index is a Parquet table that maps each record ID to its bundle, frame and offset within the frame.
Reads join against the index and decompress only the frames containing the requested records.

A bundle is renamed to its final path only when complete, and is visible to readers only through the
index, so failed or duplicate task attempts cannot corrupt the archive.
"""

import base64
import hashlib
import itertools
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatecraft.llm.seekable import FrameReader, FrameWriter
from slatecraft.operators.groups import first_per_group
from slatecraft.session import ScratchSpace
from slatecraft.sources.files import resolve_arrow_filesystem
from slatecraft.sources.stored import qualify_path

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
RECORDS = """record_id string, page_id long, url string, record_type string, refers_to_id string,
    payload_bytes long, payload_digest string, payload binary"""

# Standard WARC profile for a revisit record that omits its payload as a duplicate of a stored one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 16


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _as_uri(url: bytes | None) -> str:
    return quote(url or b"about:blank", string.punctuation)


def _serialize_record(page: dict, date: str) -> bytes:
    size = page["payload_bytes"]
    original = page["original"]
    http_headers = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _as_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return _encode_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _parse_record(record: bytes, record_id: str, with_payload: bool) -> dict:
    warc_headers, body = _parse_message(record)
    http_headers, payload = _parse_message(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    page_id = warc_headers.get("WARC-Page-ID")
    is_response = warc_headers["WARC-Type"] == "response"
    is_intact = not is_response or hashlib.sha1(payload).digest() == base64.b32decode(
        digest
    )
    if warc_headers["WARC-Record-ID"] != f"<{record_id}>" or not is_intact:
        raise ValueError(
            f"The record {record_id} is damaged, or not where the index has it."
        )
    return {
        "record_id": record_id,
        "page_id": page_id and int(page_id),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "refers_to_id": (
            None if is_response else warc_headers["WARC-Refers-To"].strip("<>")
        ),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response and with_payload else None,
    }


def _plan_records(
    pages: DataFrame, min_revisit_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per record: a response with its `payload` or a revisit with its `original`.

    Payloads are deduplicated by digest, so only the first page with a duplicated payload needs to
    be shuffled.
    """
    id_hash_sql = "md5(to_json(struct(page_id, url, sha1, check)))"
    uuid_regex_args = "'(.{8})(.{4}).(.{3}).(.{3})(.{12})', 'urn:uuid:$1-$2-3$3-8$4-$5'"
    small_payload_key = (
        f"if(payload_bytes < {min_revisit_bytes:d}, record_id, NULL) AS own"
    )
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr(
        "*",
        "length(payload) AS payload_bytes",
        "unhex(sha1(payload)) AS sha1",
        # SHA-1 collisions can be crafted, so require a second hash to match as well.
        "xxhash64(payload) AS check",
        f"regexp_replace({id_hash_sql}, {uuid_regex_args}) AS record_id",
        f"struct(sha1, check, {small_payload_key}) AS content",
    )
    metadata = scratch.save(hashed_pages.drop("payload"))
    content_groups = metadata.groupBy("content").agg(
        count("*").alias("n"), expr("min(struct(page_id, record_id, url)) AS original")
    )
    duplicates = scratch.save(content_groups.where("n > 1").drop("n"))
    originals = hashed_pages.join(
        duplicates.select("original.record_id"), "record_id", "left_semi"
    )
    revisits = (
        metadata.join(duplicates, "content")
        .where("record_id != original.record_id")
        .distinct()
    )
    return (
        hashed_pages.join(duplicates, "content", "left_anti")
        .unionByName(first_per_group(originals, ["record_id"], "page_id"))
        .unionByName(revisits, allowMissingColumns=True)
        .drop("content", "check")
    )


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 28,
) -> None:
    """Write `pages` (`page_id`, `url`, `html`) to a new archive in `archive_dir`.

    The payload is the full HTML as UTF-8, with null treated as empty. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the page with the lowest `page_id` becomes a
    response record and the rest become revisits. Null IDs sort first, and ties are broken by record
    ID. Rows that match on all three columns produce one record; other columns are ignored.

    Null or empty URLs are written as `about:blank`, and invalid URI characters are percent-encoded.
    `captured_at` defaults to the current time. Empty input produces an archive with no bundles.
    """
    bundles_uri = qualify_path(pages.sparkSession, f"{archive_dir}/bundles")
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_arrow_filesystem(bundles_uri)
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for first_page in page_iter:
            fs.create_dir(base_path)
            temp_path = f"{base_path}/.{uuid.uuid4().hex}"
            entries = []
            digest = hashlib.sha1()
            with fs.open_output_stream(temp_path, compression=None) as stream:
                writer = FrameWriter(stream, frame_bytes)
                for page in itertools.chain([first_page], page_iter):
                    record_id, record = page["record_id"], _serialize_record(page, date)
                    entries.append(
                        (record_id, page["page_id"], *writer.add(record), len(record))
                    )
                    digest.update(record_id.encode())
                    if stream.tell() >= bundle_bytes:
                        break
                writer.finish()
            filename = f"{digest.hexdigest()}.warc.zst"
            fs.move(temp_path, f"{base_path}/{filename}")
            ids, page_ids, *locations = zip(*entries)
            yield pa.record_batch(
                [ids, page_ids, [filename] * len(ids), *locations], schema=arrow_schema
            )

    with ScratchSpace(pages.sparkSession) as scratch:
        records = _plan_records(pages, min_revisit_bytes, scratch)
        records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
            f"{archive_dir}/index"
        )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index. `offset` and `length` locate each record in its decompressed `frame`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_records(
    spark: SparkSession,
    archive_dir: str,
    lookup_keys: DataFrame | None = None,
    with_payloads: bool = True,
) -> DataFrame:
    """Read all records, or only those whose `record_id` or `page_id` is in `lookup_keys`.

    Revisit records have a null `payload` but carry the payload size and digest of the record
    identified by `refers_to_id`. A corrupt frame or a payload digest mismatch fails the job.
    """
    bundles_uri = qualify_path(spark, f"{archive_dir}/bundles")
    index = read_index(spark, archive_dir)
    if lookup_keys is not None:
        index = index.join(lookup_keys, lookup_keys.columns, "left_semi")
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORDS))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_arrow_filesystem(bundles_uri)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in itertools.groupby(entries, itemgetter("bundle")):
            with fs.open_input_file(f"{base_path}/{bundle}") as file:
                reader = FrameReader(file)
                for frame_index, frame_entries in itertools.groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    locations = map(
                        itemgetter("record_id", "offset", "length"), frame_entries
                    )
                    records = [
                        _parse_record(frame[i : i + n], key, with_payloads)
                        for key, i, n in locations
                    ]
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # Index rows are much smaller than their records, so prevent Spark from coalescing partitions.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = index.repartition(
        n_partitions, "bundle", expr(f"frame DIV {_FRAMES_PER_READ}")
    )
    return partitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_partition, RECORDS
    )
