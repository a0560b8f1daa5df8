"""Find short licence notices with fuzzy matching that tolerates typos and extraction errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. Each edit affects at most one seed,
so every true match contains an exact seed. One Aho-Corasick pass finds the seeds of all notices,
and the slower fuzzy matching of ``regex`` runs only on a small window around each seed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from threadtrace.llm.blocks import NORMALIZATION_TABLE, map_texts

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RESULT_SCHEMA = """
    n_words long,
    notices array<struct<
        label: string, phrase: string, edits: int, similarity: double,
        word: long, start: long, end: long
    >>
"""


def _normalize_text(text: bytes) -> str:
    return b" ".join(text.translate(NORMALIZATION_TABLE).split()).decode(
        errors="replace"
    )


@dataclass(frozen=True)
class Notice:
    """A normalized ``phrase`` to match within an edit distance of ``max_edits``."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if self.phrase != _normalize_text(self.phrase.encode()):
            raise ValueError(
                f"Write {self.phrase!r} as {_normalize_text(self.phrase.encode())!r}"
            )
        if not 0 <= 2 * self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} cannot have {self.max_edits} edits")

    def seeds(self) -> list[tuple[str, int]]:
        """Split the phrase into seeds and return each with its end offset in the phrase."""
        num_seeds = self.max_edits + 1
        offsets = [len(self.phrase) * i // num_seeds for i in range(num_seeds + 1)]
        return [(self.phrase[start:end], end) for start, end in pairwise(offsets)]


# Standard licence phrases. Abbreviations must match exactly, as one letter changes their meaning.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("apache", "apache license version 2 0", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
    Notice("gpl", "general public license", 3),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
)


def scan_licenses(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Return ``n_words`` and matched ``notices`` in text order for each (``doc_id``, ``text``) row.

    Matching ignores case and punctuation and respects word boundaries. Each match has its
    ``edits``, its ``similarity`` (1 minus the edits per character), the index of its first ``word``
    and its end-exclusive span in the original text, in code points. Every exact match is reported;
    a fuzzy match is reported only if it does not overlap a better match of the same notice.

    No shuffle is needed. Rows are scanned independently, so null and duplicate ids pass through.
    A null or empty text has no words and no notices.
    """
    scan = partial(_scan_block, notices=tuple(dict.fromkeys(notices)))
    return map_texts(documents.select("doc_id", "text"), scan, _RESULT_SCHEMA)


class _Match(NamedTuple):
    """A matched span of the normalized text. Matches sort from best to worst."""

    edits: int
    start: int
    end: int
    notice: int


class _NoticeMatcher:
    def __init__(self, notices: Sequence[Notice]) -> None:
        self._notices = notices
        self._seeds = ahocorasick.Automaton()
        for notice_idx, notice in enumerate(notices):
            for seed, end in notice.seeds():
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, ()), (notice_idx, end)]
                )
        self._seeds.make_automaton()

    def matches(self, normalized: str) -> list[_Match]:
        """Find matches in normalized text, which must be padded with a space at both ends."""
        alignments = {
            (notice_idx, last_char_idx + 1 - seed_end)
            for last_char_idx, seeds in (
                self._seeds.iter(normalized) if self._notices else ()
            )
            for notice_idx, seed_end in seeds
        }
        verified = {
            self._verify(normalized, *alignment) for alignment in alignments
        } - {None}
        return sorted(
            _select_best_matches(verified),
            key=lambda match: (match.start, match.notice),
        )

    def _verify(self, normalized: str, notice_idx: int, start: int) -> _Match | None:
        """Return the best match of a notice near the candidate offset ``start``, or None."""
        phrase = self._notices[notice_idx].phrase
        max_edits = self._notices[notice_idx].max_edits
        if start > 0 and normalized.startswith(f" {phrase} ", start - 1):
            return _Match(0, start, start + len(phrase), notice_idx)
        window_start = max(start - max_edits - 1, 0)
        window = normalized[window_start : start + len(phrase) + max_edits + 1]
        for edits in range(1, max_edits + 1):
            pattern = f"(?<= )(?:{regex.escape(phrase)}){{e<={edits}}}(?= )"
            if match := regex.search(pattern, window):
                return _Match(
                    edits,
                    window_start + match.start(),
                    window_start + match.end(),
                    notice_idx,
                )
        return None


def _select_best_matches(matches: set[_Match]) -> Iterator[_Match]:
    covered_positions: dict[int, set[int]] = defaultdict(set)
    for match in sorted(matches):
        span = range(match.start, match.end)
        if not match.edits or covered_positions[match.notice].isdisjoint(span):
            covered_positions[match.notice].update(span)
            yield match


def _scan_block(texts: pa.Array, notices: Sequence[Notice]) -> dict[str, list]:
    matcher = _NoticeMatcher(notices)
    word_counts, matches_per_text = [], []
    for text in texts.to_pylist():
        normalized = _normalize_text(text)
        padded = f" {normalized} "
        word_counts.append(normalized.count(" ") + 1 if normalized else 0)
        matches_per_text.append(
            list(_map_to_source_spans(matcher.matches(padded), padded, text, notices))
        )
    return {"n_words": word_counts, "notices": matches_per_text}


def _map_to_source_spans(
    matches: list[_Match], normalized: str, text: bytes, notices: Sequence[Notice]
) -> Iterator[dict]:
    """Map spans in the normalized text to word indices and spans in the original text."""
    if not matches:
        return
    words_needed = normalized.count(" ", 0, max(match.end for match in matches))
    words = regex.finditer(_WORD_PATTERN, text.decode(errors="replace"))
    spans = [word.span() for word in islice(words, words_needed)]
    first_word, previous_start = -1, 0
    for match in matches:
        first_word = first_word + normalized.count(" ", previous_start, match.start)
        previous_start = match.start
        last_word = first_word + normalized.count(" ", match.start, match.end)
        notice = notices[match.notice]
        yield {
            "label": notice.label,
            "phrase": notice.phrase,
            "edits": match.edits,
            "similarity": 1 - match.edits / len(notice.phrase),
            "word": first_word,
            "start": spans[first_word][0],
            "end": spans[last_word][1],
        }
