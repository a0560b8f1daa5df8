"""Reports that run each operator with default settings on the full tables of a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as
``<name>.parquet``. Every report has a flat schema and uses digests so that two runs can be compared
without transferring any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrace.llm.decontamination import find_contamination
from threadtrace.llm.expressions import concat_distinct
from threadtrace.llm.joins import document_key
from threadtrace.llm.language_id import identify_languages, train_language_identifier
from threadtrace.llm.licenses import scan_licenses
from threadtrace.llm.packing import pack_pieces
from threadtrace.llm.perplexity import classify_quality
from threadtrace.llm.quality_rules import evaluate_quality
from threadtrace.llm.secrets import (
    EXAMPLE,
    GENERIC_DETECTORS,
    LIVE,
    SENSITIVE_VERDICTS,
    find_secrets,
)
from threadtrace.llm.simhash import group_near_duplicates
from threadtrace.llm.tables import read_corpus_table, read_trusted_ids
from threadtrace.llm.tokens import default_tokenizer_file, tokenize_into_pieces
from threadtrace.llm.toxicity import score_toxicity, train_toxicity_model
from threadtrace.llm.warc_reader import read_warc, resolve_revisits
from threadtrace.llm.warc_writer import PAGE_ID_FIELD, write_warc
from threadtrace.sources.workspace import scratch, create_temp_folder

# License phrases for which the report also counts exact matches.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the licenses each document mentions, by exact (base) or fuzzy match."""
    scanned = scan_licenses(read_corpus_table(spark, corpus_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda n: (n["edits"] == 0) & n["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        concat_distinct(F.col("base.label")).alias("base_labels"),
        concat_distinct(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
        _format_spans(F.col("notices"), "label").alias("spans"),
    )


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and longest match."""
    contamination = find_contamination(
        read_corpus_table(spark, corpus_dir, "documents"),
        read_corpus_table(spark, corpus_dir, "benchmark"),
    )
    longest_match = F.expr(
        "array_min(transform(matches, m -> struct(-m.length, m.start, m))).m"
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size(F.array_distinct("matches.item_id")).cast("long").alias("n_items"),
        F.sha2(concat_distinct(F.col("matches.item_id")), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        longest_match["length"].alias("longest_match"),
        longest_match["start"].alias("longest_match_start"),
        longest_match["item_id"].alias("longest_match_item"),
    )


def packing_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed 2048-token training sequences."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    pieces = tokenize_into_pieces(documents, default_tokenizer_file())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    is_held_out = _fold_index(4) == 2
    identifier = train_language_identifier(documents.filter(~is_held_out))
    return identify_languages(documents, identifier).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the spans of generic (base) candidates and likely real credentials in each document.

    A base span covers the full match, so an assignment's span starts at the variable name. Other
    spans, and all ``live_spans``, cover only the secret value. ``matches_sha256`` is identical to
    ``base_sha256``.
    """
    documents = read_corpus_table(spark, corpus_dir, "documents")
    generic_kinds = [detector.kind for detector in GENERIC_DETECTORS]
    is_base = F.col("kind").isin(generic_kinds)
    reported_findings = (
        find_secrets(documents)
        .filter(is_base | F.col("verdict").isin(*SENSITIVE_VERDICTS))
        .withColumn(
            "start", F.when(is_base, F.col("start")).otherwise(F.col("value_start"))
        )
        .selectExpr(
            "document",
            "struct(value_start AS start, detector, end, kind, verdict) AS finding",
            "struct(start, detector, end, kind) AS match",
        )
    )

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    base_matches = F.filter("matches", lambda match: match["kind"].isin(generic_kinds))
    base_digest = F.sha2(_format_spans(base_matches, "kind"), 256)
    live_findings = F.filter("findings", lambda finding: finding["verdict"] == LIVE)
    return (
        reported_findings.unionByName(
            documents.select(document_key()), allowMissingColumns=True
        )
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list("finding")).alias("findings"),
            F.sort_array(F.collect_list("match")).alias("matches"),
        )
        .select(
            "document.doc_id",
            *(count_findings("kind", kind) for kind in generic_kinds),
            base_digest.alias("base_sha256"),
            _format_spans(F.col("matches"), "kind").alias("spans"),
            count_findings("verdict", LIVE),
            count_findings("verdict", EXAMPLE),
            _format_spans(live_findings, "kind").alias("live_spans"),
            base_digest.alias("matches_sha256"),
        )
    )


def archive_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and report the record read back for each page."""
    with scratch(spark) as workspace:
        warc_dir = create_temp_folder(spark, "warc")
        write_warc(read_corpus_table(spark, corpus_dir, "pages"), warc_dir)
        records = workspace.keep(
            read_warc(spark, warc_dir).selectExpr(
                f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
                "bigint(length(payload)) AS payload_bytes",
                "sha1(payload) AS payload_digest",
                "record_type",
                "record_id",
                "refers_to",
            )
        )
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def near_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, corpus_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    is_held_out = _fold_index(5) == 0
    train_labels = read_corpus_table(spark, corpus_dir, "labels").filter(~is_held_out)
    scored = score_toxicity(documents, train_toxicity_model(documents, train_labels))
    return scored.select("doc_id", is_held_out.alias("held_out"), *scored.columns[1:])


def quality_rule_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's length, repetition and deviation from its language's baseline."""
    return evaluate_quality(read_corpus_table(spark, corpus_dir, "documents"))


def perplexity_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's perplexity and verdict under a model trained on trusted documents."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    return classify_quality(documents, read_trusted_ids(spark, corpus_dir))


def _fold_index(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated list of ``label:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", s[label_field], s["start"], s["end"])
        ),
        ",",
    )
