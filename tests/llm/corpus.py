"""Helpers for building small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "north": "sk ol ti ra ven dur hal om ek yr".split(),
    "south": "ma lu ci ão pe za qui no bé ga".split(),
    "east": "ка ли мо ну ре ст ов да зи пу".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÀB\u00a0İ \u2028 😀\x00x\x1c",
    "ha " * 50_000,
]

# Output and intermediate column names used by the operators, to test for name collisions.
_CONFLICTING_COLUMNS = """document _document copy cuts rejected_id _salt count rank words lines hashes common
    language score kept held_out n_words fingerprint component_id matches notices means has_letter
    piece start length ids offset owner repository detector toxic draw capture payload original"""


def make_documents_df(spark, rows: list[tuple]) -> DataFrame:
    """Build a (doc_id, text, lang, source) DataFrame, padding short rows with nulls."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    return with_conflicting_columns(spark.createDataFrame(arrow_table).coalesce(2))


def numbered(spark, texts: list[str | None]) -> DataFrame:
    return make_documents_df(spark, list(enumerate(texts)))


def table(spark, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in _CONFLICTING_COLUMNS.split()}
    )


def collect_by_id(df: DataFrame) -> dict[int | None, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def generate_prose(rng: Random, num_words: int, language: str = "north") -> str:
    """Generate sentences in which short words are frequent, as in natural language."""
    words = []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 2, 2, 3, 4])))
        words.append(word.capitalize() if not words or words[-1][-1] == "." else word)
        words[-1] += rng.choices(["", ".", ","], [24, 1, 1])[0]
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def folded_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
