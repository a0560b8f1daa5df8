"""Load CSV exports from a file system.

Every file is a delivery, regardless of name or size, and is decompressed based on its extension.
Its ``file_name`` is its path and ``received_at`` is its modification time in UTC. An export is
identified by path, and a delivery by path, modification time and length, so an overwritten file is
a new delivery of the same export. Partition folders named ``export_id=<n>`` or ``file_id=<n>`` in
the path override those ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtrace.functions import csv_text
from threadtrace.functions.text import join_in_order
from threadtrace.settings import CHUNK_BYTES, WHOLE_FILE_BYTES
from threadtrace.sources.raw_files import read_line_splits, decompress_files
from threadtrace.sources.workspace import materialize, release

_FILE_METADATA_COLUMNS = ["file_id", "export_id", "received_at", "path", "length"]
_DELIVERY_COLUMN_RENAMES = {"path": "file_name", "length": "size_bytes"}
# Matches Hadoop's empty _SUCCESS marker, which must not be mistaken for an emptied export.
_SUCCESS_MARKER_PREDICATE = "length = 0 AND endswith(path, '/_SUCCESS')"


def assign_file_ids(listing: DataFrame) -> DataFrame:
    """Return ``file_id``, ``export_id``, ``received_at``, ``path`` and ``length`` for each file."""

    def build_id_column(name: str, *hash_columns: str) -> Column:
        partition_value = F.regexp_extract(
            "path", rf".*/{name}=(-?[0-9]+)/", 1
        ).try_cast("long")
        explicit_id = F.when(~F.expr(_SUCCESS_MARKER_PREDICATE), partition_value)
        return F.coalesce(explicit_id, F.xxhash64(*hash_columns)).alias(name)

    return listing.select(
        build_id_column("file_id", "path", "modified", "length"),
        build_id_column("export_id", "path"),
        F.expr(
            "TIMESTAMP_NTZ '1970-01-01' + modified * INTERVAL 1 MICROSECOND AS received_at"
        ),
        "path",
        "length",
    )


def read_files(
    files: DataFrame, unpack: bool = True
) -> tuple[DataFrame, DataFrame | None]:
    """Read the files in a materialized ``assign_file_ids`` result. File ids must be unique.

    The first DataFrame has one row per file of at most ``WHOLE_FILE_BYTES``. The second has the
    larger files, split into numbered chunks at record boundaries, or is None if there are none.
    """
    _require_distinct_ids(files)
    files = files.withColumn("read_from", F.col("path"))
    files = decompress_files(files) if unpack else files
    max_bytes = WHOLE_FILE_BYTES.get(files.sparkSession)
    is_large = F.col("length") > max_bytes
    totals = files.groupBy(is_large).agg(F.sum("length"), F.count("*")).collect()
    size_stats = {large: stats for large, *stats in totals}
    small_splits = read_line_splits(
        files.filter(~is_large), max_bytes, *size_stats.get(False, (0, 0))
    )
    whole_files = small_splits.select(
        *_FILE_METADATA_COLUMNS, F.col("content").cast("string")
    ).withColumnsRenamed(_DELIVERY_COLUMN_RENAMES)
    if True not in size_stats:
        return whole_files, None
    split_bytes = CHUNK_BYTES.get(files.sparkSession)
    return whole_files, _align_splits_to_records(
        read_line_splits(files.filter(is_large), split_bytes, *size_stats[True])
    )


def _require_distinct_ids(files: DataFrame) -> None:
    duplicate = (
        files.groupBy("file_id")
        .agg(F.min("path").alias("one"), F.max("path").alias("other"))
        .filter("one != other")
        .first()
    )
    if duplicate:
        raise ValueError(
            f"{duplicate.one} and {duplicate.other} have the same file_id {duplicate.file_id}"
        )


def _align_splits_to_records(line_splits: DataFrame) -> DataFrame:
    """Convert line-aligned splits into record-aligned chunks.

    Quoted fields can contain line breaks, so parsing a split requires knowing whether it starts
    inside quotes. Each split is scanned in parallel under both assumptions, and only those two
    results are shuffled by file to resolve the actual quote state.
    """
    text_splits = line_splits.selectExpr(
        *_FILE_METADATA_COLUMNS, "start", "string(content) AS text"
    ).filter("text != ''")
    splits = materialize(text_splits, bulky=True)
    splits_with_state = splits.join(_compute_split_states(splits), ["path", "start"])
    chunks = materialize(
        _cut_at_record_boundaries(splits_with_state).withColumnsRenamed(
            _DELIVERY_COLUMN_RENAMES
        ),
        bulky=True,
    )
    release(splits)
    return chunks


def _compute_split_states(splits: DataFrame) -> DataFrame:
    """Compute each split's index, initial quote state and the split where its open record began."""
    text = F.col("text")
    text = F.when(F.col("start") == 0, csv_text.strip_byte_order_mark(text)).otherwise(
        text
    )
    quote_prefixed = F.concat(F.lit('"'), text)
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    transitions = splits.select(
        "path",
        "start",
        F.is_valid_utf8(text).alias("is_text"),
        csv_text.has_unclosed_quote(text).alias("opens"),
        csv_text.has_unclosed_quote(quote_prefixed).alias("stays_open"),
        (csv_text.first_record_length(quote_prefixed) - 1).alias("rest_of_record"),
    )
    # A split preserves the quote state, flips it, or resets it to a fixed value. The current state
    # is therefore the value of the last reset, inverted once for each flip since then.
    flip_count = F.count_if(F.expr("opens AND NOT stays_open")).over(preceding_window)
    last_reset = F.last(
        F.expr("if(opens = stays_open, int(opens) + flips, NULL)"), True
    ).over(preceding_window)
    in_quotes = (F.coalesce(last_reset, F.lit(0)) + F.col("flips")) % 2 == 1
    last_record_start = F.expr(
        "max(if(NOT in_quotes OR rest_of_record >= 0, number, NULL))"
    )
    return (
        transitions.withColumns(
            {"number": F.row_number().over(ordered_window) - 1, "flips": flip_count}
        )
        # A file that is not valid UTF-8 has no record boundaries to preserve.
        .withColumn("in_quotes", in_quotes & F.bool_and("is_text").over(file_window))
        .withColumn("record_began_in", last_record_start.over(preceding_window))
        .withColumn(
            "never_closed", F.col("number") > last_record_start.over(file_window)
        )
        .drop("is_text", "opens", "stays_open", "flips")
    )


def _cut_at_record_boundaries(splits_with_state: DataFrame) -> DataFrame:
    """Merge each split's leading partial record into the chunk where that record began.

    Splits after an unclosed quote (``never_closed``) stay separate chunks, since their combined
    size is unbounded.
    """
    parts = F.expr("""inline(CASE
            WHEN NOT in_quotes OR never_closed THEN array(struct(number AS piece, text AS part))
            WHEN rest_of_record < 0 THEN array(struct(record_began_in AS piece, text AS part))
            ELSE array(
                struct(record_began_in AS piece, left(text, rest_of_record) AS part),
                struct(number AS piece, substr(text, rest_of_record + 1) AS part))
        END)""")
    return (
        splits_with_state.select(
            *_FILE_METADATA_COLUMNS, "number", "never_closed", parts
        )
        .groupBy(*_FILE_METADATA_COLUMNS, "piece", "never_closed")
        .agg(join_in_order("number", F.col("part")).alias("content"))
    )
