"""Per-platform settings (``ExportSettings``) and per-cluster tuning options (``TuningOption``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from threadtrace.functions.dates import validate_datetime_format

# Date format and deleted-message placeholder of a standard export.
DATETIME_FORMAT = "%m/%d/%y %I:%M:%S %p"
DELETED_MARKER = "[Deleted Message]"

# Formats that the date format audit tries on every export.
CANDIDATE_FORMATS = (
    DATETIME_FORMAT,
    "%d/%m/%y %I:%M:%S %p",
    "%d/%m/%Y %H:%M:%S",
    "%d.%m.%y %H:%M",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d %H:%M:%S.%f",
    "%d %b %Y %H:%M",
    "%B %d, %Y",
    "%Y%m%d %H%M",
    "%Y-%m-%d",
    "%m/%d/%y",
)

# Field values treated as missing in a delivered file. Matches the default NA values in pandas.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Maximum gap (inclusive) since the previous message for a message to be part of a burst.
BURST_THRESHOLD_SECONDS = 60


@dataclass(frozen=True)
class ExportSettings:
    """Per-platform export parsing options. An empty ``missing_tokens`` keeps all text verbatim."""

    datetime_format: str = DATETIME_FORMAT
    deleted_marker: str = DELETED_MARKER
    missing_tokens: tuple[str, ...] = MISSING_TOKENS

    def __post_init__(self) -> None:
        validate_datetime_format(self.datetime_format)


DEFAULT_EXPORT_SETTINGS = ExportSettings()


@dataclass(frozen=True)
class TuningOption:
    """A Spark setting that sizes units of work. It affects speed and memory, never results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Groups with more rows than this are split into slices instead of being processed by one task.
LARGE_GROUP_ROWS = TuningOption("spark.threadtrace.largeGroupRows", 100_000)
# Target number of rows per slice.
SLICE_ROWS = TuningOption("spark.threadtrace.sliceRows", 1 << 15)
# Target number of rows each task sorts for running totals, when the row count is known.
TASK_ROWS = TuningOption("spark.threadtrace.taskRows", 1 << 18)
# Number of a conversation's participants that are paired with each other in one task.
TILE_MEMBERS = TuningOption("spark.threadtrace.tileMembers", 256)
# Delivered files larger than WHOLE_FILE_BYTES are read by multiple tasks in chunks of CHUNK_BYTES.
WHOLE_FILE_BYTES = TuningOption("spark.threadtrace.wholeFileBytes", 8 << 20)
CHUNK_BYTES = TuningOption("spark.threadtrace.pieceBytes", 256 << 10)
# Multiline CSV is not splittable on read, so limit the number of rows per output file.
CSV_FILE_ROWS = TuningOption("spark.threadtrace.csvFileRows", 500_000)
# Number of search terms matched in one pass over the messages.
TERMS_PER_PASS = TuningOption("spark.threadtrace.termsPerPass", 1000)
# Number of edges a task holds in memory while computing connected components for its partition.
EDGES_IN_MEMORY = TuningOption("spark.threadtrace.edgesInMemory", 1_000_000)
