"""Write web pages to WARC files, deduplicating large payloads."""

from __future__ import annotations

import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.functions.text import null_to_empty
from threadtrace.llm.joins import salted_left_join
from threadtrace.llm.warc_format import encode
from threadtrace.settings import TuningOption
from threadtrace.sources.folders import create_folder, first_data_file, qualify_path
from threadtrace.sources.raw_files import resolve_file_system
from threadtrace.sources.workspace import materialize, scratch, eager_shuffle_cleanup

# Roll over to a new file once the current one reaches this size.
ARCHIVE_BYTES = TuningOption("spark.threadtrace.llm.warcFileBytes", 1 << 30)

PAGE_ID_FIELD = "Page-ID"

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# The standard WARC profile URI for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    compressed: bool = True,
) -> DataFrame:
    """Write a record for each (``page_id``, ``url``, ``html``); return each file's path and counts.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest id
    is written as a ``response`` and the others as ``revisit`` records that refer to it. Null html
    becomes an empty payload, a null url becomes ``about:blank``, and a null id is omitted from its
    record. Duplicate rows produce duplicate records.

    ``folder`` must not already contain data. Files are renamed into place only when complete, and
    task retries are idempotent, so losing an executor neither drops nor duplicates records.
    """
    spark = pages.sparkSession
    if first_data_file(spark, folder):
        raise FileExistsError(f"{folder} already holds files")
    create_folder(spark, folder)
    write_partition = partial(
        _write_files,
        folder=qualify_path(spark, folder),
        max_bytes=ARCHIVE_BYTES.get(spark),
        date=datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        compressed=compressed,
    )
    payload = null_to_empty("html").cast("binary")
    capture = F.struct("page_id", F.sha1(payload).alias("digest")).alias("capture")
    captures = pages.select(capture, "url", payload.alias("payload"))
    with scratch(spark) as workspace, eager_shuffle_cleanup(spark):
        return workspace.keep(
            captures.repartition("capture")
            .join(_find_revisits(captures, min_revisit_bytes), "capture", "left")
            .sortWithinPartitions("capture", "url")
            .mapInArrow(write_partition, "path string, records long, bytes long")
        )


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each ``capture`` that duplicates a large payload, with its ``original`` page id."""
    eligible = materialize(
        df.filter(F.length("payload") >= min_bytes).select("capture.*").distinct()
    )
    originals = eligible.groupBy("digest").agg(F.max("page_id").alias("original"))
    return materialize(
        salted_left_join(eligible, originals, "digest", "page_id")
        .filter("page_id IS DISTINCT FROM original")
        .selectExpr("struct(page_id, digest) AS capture", "original")
    )


def _write_files(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    max_bytes: int,
    date: str,
    compressed: bool,
) -> Iterator[pa.RecordBatch]:
    fs, fs_path = resolve_file_system(folder)
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch[start : start + 256].to_pylist()
    )
    records = (_encode_record(row, date, compressed) for row in rows)
    for file_idx, first_record in enumerate(records):
        name = (
            f"part-{TaskContext.get().partitionId():05}-{file_idx:04}.warc"
            + ".gz" * compressed
        )
        temp_path = f"{fs_path}/.{name}.{uuid.uuid4().hex}"
        count = size = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for record in chain([first_record], records):
                count, size = count + 1, size + file.write(record)
                if size >= max_bytes:
                    break
        fs.move(temp_path, f"{fs_path}/{name}")
        yield pa.record_batch(
            {"path": [f"{folder}/{name}"], "records": [count], "bytes": [size]}
        )


def _encode_record(row: dict, date: str, compressed: bool) -> bytes:
    page_id = row["capture"]["page_id"]
    digest = row["capture"]["digest"]

    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id}/{digest}').urn}>"

    is_revisit = row["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = str(page_id)
    if is_revisit:
        fields |= {
            "WARC-Refers-To": build_record_id(row["original"]),
            "WARC-Profile": _REVISIT_PROFILE,
        }
    http_header = _HTTP_HEADER.format(len(row["payload"])).encode()
    return encode(
        fields, http_header if is_revisit else http_header + row["payload"], compressed
    )
