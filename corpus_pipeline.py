"""From raw documents to packed training sequences: filter, deduplicate, replace personal data, pack.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <new output folder>

The data directory contains `documents.parquet` and `labels.parquet`. Each stage writes its output as Parquet and the
next stage reads it back, so losing an executor only recomputes part of one stage and intermediate results can be
inspected. Every stage except the last preserves its input columns, regardless of their names. All stages handle null
ids, null, empty and very long texts, and duplicate rows, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from fundlake.llm import queries
from fundlake.llm.corpus import restore_columns, read_table, nest_columns
from fundlake.llm.exact_dedup import drop_exact_duplicates
from fundlake.llm.packing import pack_documents
from fundlake.llm.pii import replace_personal_data
from fundlake.llm.quality_model import drop_low_quality
from fundlake.llm.simhash import drop_near_duplicates
from fundlake.llm.tokenizing import tokenizer_path
from fundlake.scratch import scratch_dir, scratch_scope
from fundlake.session import build_session, job_settings
from fundlake.sources import files


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in `sf_dir` and drop low-quality documents. Without labels, all are kept."""
    return drop_low_quality(
        docs, queries.quality_model(docs, sf_dir), queries.MIN_QUALITY
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping one row with the lowest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per SimHash near-duplicate cluster. Texts with no words share a cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def substitute_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values, keeping all rows and recomputing `n_chars` for modified texts."""
    replaced = replace_personal_data(nest_columns(docs), queries.surrogate_key(spark))
    if "n_chars" in docs.columns:
        updated_rest = col("rest").withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
        replaced = replaced.withColumn(
            "rest", when(col("n_replaced") > 0, updated_rest).otherwise(col("rest"))
        )
    return restore_columns(replaced, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per chunk with its ids and its position in a sequence."""
    return pack_documents(
        docs,
        tokenizer_path(queries.TOKENIZER_FILE),
        queries.SEQUENCE_TOKENS,
        queries.END_ID,
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii_surrogates", substitute_personal_data),
    ("best_fit_packing", pack_sequences),
]


def _has_success_marker(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/_SUCCESS")


def _resolve_stage_dir(spark: SparkSession, first: str) -> str:
    """Return the first attempt directory that is complete or does not exist. Partial outputs are left untouched."""
    attempt_dirs = (
        f"{first}_attempt{attempt}" if attempt > 1 else first for attempt in count(1)
    )
    return next(
        path
        for path in attempt_dirs
        if _has_success_marker(spark, path) or not files.exists(spark, path)
    )


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Each stage writes to a new subdirectory of `output_dir`, which defaults to a shared scratch directory. With
    `resume`, a previous run in `output_dir` continues after its last completed stage. Otherwise, existing stage
    directories raise an error.
    """
    output_dir = output_dir or scratch_dir(spark, "corpus")
    paths, completed = [
        f"{output_dir}/{index}_{name}"
        for index, (name, _) in enumerate(STAGES, start=1)
    ], 0
    if resume:
        paths = [_resolve_stage_dir(spark, path) for path in paths]
        completed = max(
            (
                index
                for index, path in enumerate(paths, start=1)
                if _has_success_marker(spark, path)
            ),
            default=0,
        )
    docs = (
        spark.read.parquet(paths[completed - 1])
        if completed
        else read_table(spark, sf_dir, "documents")
    )
    for (_, stage), path in zip(STAGES[completed:], paths[completed:]):
        with job_settings(spark), scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="continue after the last stage finished in output_dir",
    )
    args = parser.parse_args()
    run(build_session("fundlake-corpus"), args.data_dir, args.output_dir, args.resume)


if __name__ == "__main__":
    main()
