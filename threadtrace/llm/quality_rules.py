"""Reject documents that are too short, too repetitive, or statistical outliers for their language.

Prose in a given language has a stable distribution of character classes and common words. Menus,
keyword lists, all-caps text and symbol noise deviate from it, as measured by the Jensen-Shannon
distance between a document's histograms and its language's. Only built-in Spark functions are used,
and metrics are computed row by row, so document text is never shuffled to compute them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtrace.functions.text import null_to_empty
from threadtrace.llm.expressions import let, total
from threadtrace.sources.workspace import materialize, eager_shuffle_cleanup

_CONTROL_WHITESPACE = r"\x09-\x0D"

# Patterns for all character classes except whitespace, lowercase or caseless letters, and the
# catch-all "other" class.
_CLASS_PATTERNS = {
    "symbol": "#*$%&|<>",
    "capital": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r""".,;:'"()\-""",
}
CHARACTER_CLASSES = (*_CLASS_PATTERNS, "space", "small", "other")

_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 for identical histograms to 1 for disjoint ones.

    Sampling noise alone puts a histogram with few observations far from any reference. Each squared
    distance threshold is therefore raised by ``chance_allowance * bins / observations``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 32
    max_character_distance: float = 0.17
    max_word_distance: float = 0.3
    chance_allowance: float = 0.25


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each (``doc_id``, ``text``, ``lang``) row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by a repeated trigram. ``base_failed`` flags documents with
    too few words or too many repeated words. A document is kept if it passes those checks and both
    ``character_distance`` and ``word_distance`` are within their thresholds.

    Reference distributions are computed from all input documents, with null treated as a separate
    language. Null or blank text has zero words and null distances. Null and duplicate ids are
    preserved.
    """
    texts_df = documents.select(
        "doc_id",
        F.struct("lang").alias("language"),
        null_to_empty("text").alias("text"),
    )
    with eager_shuffle_cleanup(documents.sparkSession):
        # Materializing these few rows lets Spark broadcast them if they are small enough.
        common_words_df = materialize(_find_common_words(texts_df, rules.common_words))
        metrics_df = materialize(
            _compute_text_metrics(
                texts_df.join(common_words_df, "language", "left"), rules
            )
        )
        references_df = materialize(_compute_reference_distributions(metrics_df, rules))

    def exceeds_threshold(
        distance_col: str, threshold: float, counts_col: str
    ) -> Column:
        noise_margin = rules.chance_allowance * F.try_divide(
            F.size(counts_col), total(F.col(counts_col))
        )
        return F.coalesce(
            F.col(distance_col) ** 2 > threshold**2 + noise_margin, F.lit(False)
        )

    def get_class_count(class_name: str) -> Column:
        return F.col("class_counts")[CHARACTER_CLASSES.index(class_name)]

    is_rejected = (
        F.col("base_failed")
        | exceeds_threshold(
            "character_distance", rules.max_character_distance, "class_counts"
        )
        | exceeds_threshold("word_distance", rules.max_word_distance, "word_counts")
    )
    return (
        metrics_df.join(references_df, "language")
        .withColumn(
            "character_distance",
            _jensen_shannon_distance("class_counts", "class_shares"),
        )
        .withColumn(
            "word_distance", _jensen_shannon_distance("word_counts", "word_shares")
        )
        .select(
            "doc_id",
            "n_words",
            (total(F.col("class_counts")) - get_class_count("space"))
            .cast("long")
            .alias("word_chars"),
            get_class_count("symbol").cast("long").alias("n_symbols"),
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            (~is_rejected).alias("kept"),
            "character_distance",
            "word_distance",
        )
    )


def _find_common_words(texts_df: DataFrame, top_n: int) -> DataFrame:
    """Return the hashes of the most frequent alphabetic words per ``language``, as ``common``."""
    # Each task keeps only its local top words, so a large language does not become a hot key.
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    return (
        texts_df.select("language.lang", F.explode(_words(F.col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
        # Referencing the count prevents predicate pushdown, so the regex runs once per distinct word.
        .filter(F.when(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"), F.col("count")) > 0)
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= top_n)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.xxhash64("word"))).alias("common"))
        .select(F.struct("lang").alias("language"), "common")
    )


def _compute_reference_distributions(
    metrics_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the reference ``class_shares`` and ``word_shares`` for each ``language``.

    Each class share is the median across documents, so it is robust to a minority of low-quality
    ones. Shares are rounded to thousandths to bound the memory used by the exact median.
    """
    quantized_shares = (
        F.round(1000 * F.col("shares")[i]).cast("int")
        for i in range(len(CHARACTER_CLASSES))
    )
    word_counts = (F.col("word_counts")[i] for i in range(rules.common_words + 1))
    return (
        metrics_df.withColumn("shares", _normalize_counts(F.col("class_counts")))
        .groupBy("language")
        .agg(
            F.array(*map(F.median, quantized_shares)).alias("classes"),
            F.array(*map(F.sum, word_counts)).alias("words"),
        )
        .select(
            "language",
            _normalize_counts(F.col("classes")).alias("class_shares"),
            _normalize_counts(F.col("words")).alias("word_shares"),
        )
    )


def _words(text: Column) -> Column:
    # Splitting on a single literal character is several times faster than on a character class.
    return F.array_remove(
        F.split(F.regexp_replace(text, f"[{_CONTROL_WHITESPACE}]", " "), " "), ""
    )


def _compute_text_metrics(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-document counts. The last element of ``word_counts`` counts uncommon words.

    Spark interprets lambdas but generates code for other functions, so work inside lambdas is
    minimized and words are processed as hashes.
    """
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^ {_CONTROL_WHITESPACE}]")
    )
    common_counts = (
        F.zeroifnull(
            F.size("hashes")
            - F.array_size(F.array_remove("hashes", F.get("common", n)))
        )
        for n in range(rules.common_words)
    )
    return (
        texts_df.withColumns({"words": _words(F.col("text")), "lines": lines})
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("sorted_runs", _sorted_trigram_hashes(F.col("hashes")))
        .select(
            "doc_id",
            "language",
            F.size("words").cast("long").alias("n_words"),
            (F.size("lines") - F.size(F.array_distinct("lines")))
            .cast("long")
            .alias("n_dup_lines"),
            _count_repeated_words(F.col("words"), F.col("sorted_runs")).alias(
                "n_repeat_words"
            ),
            _count_character_classes(F.col("text")).alias("class_counts"),
            _append_remainder(F.array(*common_counts), F.size("words")).alias(
                "word_counts"
            ),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < rules.min_words)
            | (
                100 * F.col("n_repeat_words")
                > rules.max_repeat_percent * F.col("n_words")
            ),
        )
    )


def _count_character_classes(text: Column) -> Column:
    """Count the characters in each of ``CHARACTER_CLASSES``."""

    def build_counts(remaining_text: Column, space_count: Column) -> Column:
        def count_matches(char_class: str) -> Column:
            return F.length(F.regexp_replace(remaining_text, f"[^{char_class}]+", ""))

        removed_count = F.octet_length(text) - F.octet_length(remaining_text)
        counts = F.array(
            *map(count_matches, _CLASS_PATTERNS.values()),
            count_matches(_CONTROL_WHITESPACE) + space_count,
            count_matches(r"\p{Ll}\p{Lo}\p{Lm}\p{M}") + removed_count - space_count,
        )
        return _append_remainder(counts, removed_count + F.length(remaining_text))

    # Most characters are a-z or spaces, so removing them leaves far less to scan for other classes.
    space_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return let(
        F.regexp_replace(text, "[a-z ]+", ""),
        lambda remaining_text: let(
            space_count, lambda n: build_counts(remaining_text, n)
        ),
    )


def _sorted_trigram_hashes(word_hashes: Column) -> Column:
    """Return sorted word trigram hashes, each with its position packed into the low bits."""
    num_trigrams = F.greatest(F.size(word_hashes) - 2, F.lit(0))
    trigrams = F.arrays_zip(
        *(F.slice(word_hashes, start, num_trigrams) for start in (1, 2, 3))
    )
    return F.sort_array(
        F.transform(
            trigrams,
            lambda trigram, pos: F.shiftleft(
                F.xxhash64(trigram), _POSITION_BITS
            ).bitwiseOR(pos),
        )
    )


def _count_repeated_words(words: Column, sorted_hashes: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    The few trigrams that share a hash are re-sorted and compared as text, so the count is exact.
    """

    def find_adjacent_duplicates(sorted_values: Column, are_equal) -> Column:
        next_values = F.slice(sorted_values, 2, F.size(sorted_values))
        pairs = F.arrays_zip(sorted_values.alias("a"), next_values.alias("b"))
        equal_pairs = F.filter(pairs, lambda pair: are_equal(pair["a"], pair["b"]))
        return let(equal_pairs, lambda matches: F.concat(matches["a"], matches["b"]))

    def resolve_trigram(entry: Column) -> Column:
        pos = entry.bitwiseAND(_POSITION_MASK).cast("int")
        trigram = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(trigram.alias("run"), pos.alias("place"))

    candidates = find_adjacent_duplicates(
        sorted_hashes,
        lambda a, b: F.shiftright(a, _POSITION_BITS) == F.shiftright(b, _POSITION_BITS),
    )
    duplicates = let(
        F.sort_array(F.transform(F.array_distinct(candidates), resolve_trigram)),
        lambda trigrams: find_adjacent_duplicates(
            trigrams, lambda a, b: a["run"] == b["run"]
        ),
    )
    start_positions = F.array_distinct(duplicates["place"])
    covered_positions = F.flatten(
        F.transform(start_positions, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.size(F.array_distinct(covered_positions)).cast("long")


def _append_remainder(counts: Column, total_count: Column) -> Column:
    return let(
        counts,
        lambda values: F.array_append(
            values, (total_count - total(values)).cast("int")
        ),
    )


def _normalize_counts(counts: Column) -> Column:
    """Normalize counts to sum to 1, or return null if their sum is zero."""
    return let(
        total(counts),
        lambda total_count: F.when(
            total_count > 0, F.transform(counts, lambda n: n / total_count)
        ),
    )


def _jensen_shannon_distance(counts_col: str, reference_col: str) -> Column:
    """Return the base-2 Jensen-Shannon distance from a histogram to a reference distribution."""

    def compute_divergence(p: Column, q: Column) -> Column:
        p_term, q_term = (
            F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )
        return (p_term + q_term) / 2

    divergence = total(
        F.zip_with(
            _normalize_counts(F.col(counts_col)), reference_col, compute_divergence
        )
    )
    return F.when(F.col("n_words") > 0, F.sqrt(F.abs(divergence)))
