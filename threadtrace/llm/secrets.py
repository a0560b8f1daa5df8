"""Detect credentials in documents and use owner counts to separate real ones from examples.

A value published by many unrelated owners was copied from documentation. A value with a single
owner, however often it is repeated, probably belongs to them and may still be valid. Candidates are
therefore hashed and counted by repository and owner across the corpus. Only hashes are shuffled or
stored, never the raw values, and all processing uses built-in Spark functions.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtrace.functions.text import null_to_empty
from threadtrace.llm.expressions import let
from threadtrace.llm.joins import document_key, salted_left_join, unique_column_name
from threadtrace.sources.workspace import materialize, scratch


@dataclass(frozen=True)
class Detector:
    """Matches the prefix ``lead`` followed by a ``value`` of at least ``min_length`` characters.

    Both are Java regexes without capturing groups. Matches are leftmost and non-overlapping.
    """

    kind: str
    value: str
    min_length: int = 1
    lead: str = ""


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_DETECTORS = (
    Detector(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=12,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Detector("access", r"AKIA[A-Z0-9]+", min_length=18),
    Detector("hex", r"[0-9a-f]{16,}"),
)

# The published formats of well-known credentials.
FORMAT_DETECTORS = (
    Detector("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Detector("google", r"AIza[A-Za-z0-9_-]{35}"),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Detector("private_key", r"[A-Za-z0-9+/=\s]{64,}", lead=r"PRIVATE KEY-----"),
    Detector("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Detector("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    Detector("url_password", r"[^\s/@]{6,}+(?=@)", lead=r"://[^\s/:@]++:"),
)

DETECTORS = GENERIC_DETECTORS + FORMAT_DETECTORS

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
SENSITIVE_VERDICTS = (LIVE, SHARED)

# Heuristics for detecting placeholder values.
_PLACEHOLDER_WORDS = "(?i)example|placeholder|changeme|redacted|your[_-]|xxxxxx"
_MIN_DISTINCT_CHARACTERS = 4


def find_secrets(
    documents: DataFrame,
    owner: Column | str = "source",
    repository: Column | str | None = None,
    detectors: Sequence[Detector] = DETECTORS,
    example_threshold: int = 5,
) -> DataFrame:
    """Scan (``doc_id``, ``text``) rows and return one row per candidate, with its ``verdict``.

    ``start`` and ``end`` (exclusive) are the code point offsets of the match, and the value itself
    begins at ``value_start``. ``n_owners`` and ``n_repositories`` are distinct counts per value.
    The verdict is ``example`` if both reach ``example_threshold``, ``placeholder`` if the value
    looks like one, ``live`` if it has a single owner, and ``shared`` otherwise.

    If ``repository`` is omitted, each distinct text counts as one repository, so mirrors of a
    leaked file do not turn it into an example. Null owners count as one owner, and null
    repositories as one repository. Rows with the same id and text are treated as one ``document``.
    Null or empty text yields no candidates.
    """
    keyed_documents = documents.select(
        document_key(),
        F.xxhash64(owner).alias("owner"),
        F.xxhash64("text" if repository is None else repository).alias("repository"),
        null_to_empty("text").alias("text"),
    )
    candidates = materialize(_find_candidates(keyed_documents, detectors))
    value_counts = candidates.groupBy("value_hash").agg(
        F.count_distinct("owner").alias("n_owners"),
        F.count_distinct("repository").alias("n_repositories"),
    )
    verdict = (
        F.when(F.least("n_owners", "n_repositories") >= example_threshold, EXAMPLE)
        .when(F.col("is_placeholder"), PLACEHOLDER)
        .when(F.col("n_owners") == 1, LIVE)
        .otherwise(SHARED)
    )
    occurrences = candidates.drop("owner", "repository").distinct()
    return salted_left_join(occurrences, value_counts, "value_hash", "document").select(
        "document.doc_id",
        "document",
        "detector",
        F.lit([detector.kind for detector in detectors])[F.col("detector")].alias(
            "kind"
        ),
        "start",
        "value_start",
        "end",
        F.lower(F.hex("value_hash")).alias("value_sha256"),
        "n_repositories",
        "n_owners",
        verdict.alias("verdict"),
    )


def _find_candidates(documents: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return candidate matches with their offsets.

    Spark's regex extraction does not return offsets, so they are computed as a running sum of gap
    and match lengths.
    """
    key_cols = ["document", "owner", "repository"]
    matches = (
        documents.select(
            *key_cols,
            F.posexplode(F.array(*map(_extract_matches, detectors))).alias(
                "detector", "all"
            ),
        )
        .select(*key_cols, "detector", F.posexplode("all").alias("number", "match"))
        .select(*key_cols, "detector", "number", "match.*")
        .distinct()
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy(*key_cols, "detector").orderBy("number")
    )
    min_length = F.lit([detector.min_length for detector in detectors])[
        F.col("detector")
    ]
    return (
        matches.withColumn("end", end_offset)
        .filter(F.col("value_length") >= min_length)
        .selectExpr(
            *key_cols,
            "detector",
            "end - length AS start",
            "end - value_length AS value_start",
            "end",
            "value_hash",
            "is_placeholder",
        )
    )


def _extract_matches(detector: Detector) -> Column:
    """Extract all matches in ``text``. ``advance`` is the distance between consecutive ends."""
    pattern = F.lit(
        f"(?:{detector.lead})({detector.value})" if detector.lead else detector.value
    )

    def build_match_struct(match: Column, gap: Column, value: Column) -> Column:
        has_few_distinct_chars = (
            F.size(F.array_distinct(F.split(value, ""))) < _MIN_DISTINCT_CHARACTERS
        )
        return F.struct(
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("length"),
            F.length(value).alias("value_length"),
            F.unhex(F.sha2(value, 256)).alias("value_hash"),
            (has_few_distinct_chars | value.rlike(_PLACEHOLDER_WORDS)).alias(
                "is_placeholder"
            ),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
        values = F.regexp_extract_all("text", pattern, 1) if detector.lead else matches
        zipped = F.arrays_zip(
            matches.alias("match"), gaps.alias("gap"), values.alias("value")
        )
        structs = F.transform(
            zipped, lambda x: build_match_struct(x["match"], x["gap"], x["value"])
        )
        return F.when(F.size(matches) > 0, structs)

    return let(F.regexp_extract_all("text", pattern, 0), build_match_array)


def redact_secrets(
    documents: DataFrame,
    findings: DataFrame,
    replacement: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Return ``documents`` with the values of live and shared ``findings`` redacted from ``text``.

    Overlapping or adjacent values get a single replacement. No rows are dropped, and rows without
    such findings are unchanged, including those with null text. If ``length_column`` exists, it is
    recomputed for redacted rows.
    """
    key_col = unique_column_name(documents, "document")
    spans_col = unique_column_name(documents, "cuts")
    with scratch(documents.sparkSession) as workspace:
        sensitive_findings = findings.filter(F.col("verdict").isin(*SENSITIVE_VERDICTS))
        spans = workspace.keep(
            _get_unredacted_spans(sensitive_findings).toDF(key_col, spans_col)
        )

    def redact_text(encoded_text: Column) -> Column:
        def extract_span(span: Column) -> Column:
            byte_length = F.coalesce(
                4 * (span["end"] - span["start"]), F.length(encoded_text)
            )
            span_bytes = F.substring(encoded_text, 4 * span["start"] + 1, byte_length)
            # Decoding strips a leading BOM, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), span_bytes), "UTF-32")

        return F.array_join(F.transform(spans_col, extract_span), replacement)

    # A fixed-width encoding allows slicing by offset without scanning the preceding text.
    redacted_text = let(F.encode("text", "UTF-32"), redact_text)
    column_updates = {"text": redacted_text}
    if length_column in documents.columns:
        column_updates[length_column] = F.length("text")
    joined = documents.join(spans, document_key() == F.col(key_col), "left")
    for name, value in column_updates.items():
        joined = joined.withColumn(
            name, F.when(F.col(spans_col).isNull(), F.col(name)).otherwise(value)
        )
    return joined.drop(key_col, spans_col)


def _get_unredacted_spans(findings: DataFrame) -> DataFrame:
    """Return the spans around the secret values per ``document``. The last span has a null end."""
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("value_start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_expr = "struct(int(coalesce(covered, 0)) AS start, int(value_start) AS end)"
    return (
        findings.withColumn("covered", F.max("end").over(preceding_window))
        .groupBy("document")
        .agg(
            F.array_append(
                F.expr(
                    f"sort_array(collect_list(if(value_start <= covered, NULL, {gap_expr})))"
                ),
                F.expr("struct(int(max(end)) AS start, int(NULL) AS end)"),
            )
        )
    )
