"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory, and processes the
full output of the previous stage. All stages but the last preserve the columns of ``docs``. Empty
input produces empty output. Each stage documents how it handles null texts, duplicate rows and
null ids.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrace.llm.decontamination import remove_contaminated
from threadtrace.llm.packing import assemble_sequences, pack_pieces
from threadtrace.llm.perplexity import remove_low_quality
from threadtrace.llm.secrets import find_secrets, redact_secrets
from threadtrace.llm.simhash import remove_near_duplicates
from threadtrace.llm.tables import read_corpus_table, read_trusted_ids
from threadtrace.llm.tokens import default_tokenizer_file, tokenize_into_pieces
from threadtrace.session import build_session
from threadtrace.sources.workspace import release, scratch, eager_shuffle_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with high perplexity under a model of the trusted documents.

    Rows with the same id, including a null id, are kept or dropped together.
    """
    return remove_low_quality(docs, read_trusted_ids(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Identical rows count as duplicates, as do all null and empty texts.
    """
    return remove_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item. Null texts are kept."""
    return remove_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with one or a few owners and update ``n_chars`` in the affected rows.

    Widely copied example credentials are left unchanged. No rows are dropped.
    """
    return redact_secrets(
        docs, find_secrets(docs, owner="source"), length_column="n_chars"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and slot in a 2048-token sequence.

    A null or empty text yields only the end token. ``assemble_sequences`` concatenates the pieces.
    """
    pieces = tokenize_into_pieces(docs, default_tokenizer_file(), capacity=2048)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), capacity=2048)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor
    recomputes at most part of one stage. Each checkpoint is deleted once the next is complete.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch(spark) as workspace, eager_shuffle_cleanup(spark):
            output_df = workspace.keep(stage(spark, docs, sf_dir))
        release(docs)
        docs = output_df
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "--corpus", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
