"""Queries that run each corpus operator with production settings on a directory's full `documents` table.

Most return one compact row per document or piece, with digests instead of texts and token ids, so that runs can be
compared. Vocabulary files are read from `tokenizer_dir`, which defaults to the directory set by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, length, lit, sha2, size

from fundlake.llm.byte_bpe import ID_TYPE, encode_texts
from fundlake.llm.compression import fit_bands, apply_compression_rules
from fundlake.llm.corpus import read_table, text_bytes
from fundlake.llm.exact_dedup import exact_duplicate_groups
from fundlake.llm.packing import pack_documents
from fundlake.llm.pii import replace_personal_data
from fundlake.llm.quality_model import QualityModel, score_quality, train_quality_model
from fundlake.llm.repeats import remove_repeated_substrings
from fundlake.llm.sharding import assign_shards, rebalance, with_slots
from fundlake.llm.simhash import near_duplicate_groups
from fundlake.llm.tokenizing import count_tokens, tokenizer_path
from fundlake.scratch import scratch_dir, scratch_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS, END_ID = 1024, 2
# BAND_REACH is the standard Tukey fence multiplier. The compression ratio barely varies within 0.25 of log2(length).
BAND_REACH = 1.5
BAND_STEPS = 4
BAND_HEADROOM = 0.25
MIN_QUALITY = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_REPEAT_BYTES = 400
SHARDS = 24

# Spark redacts the value of any config key containing "secret" wherever it lists the configuration.
SURROGATE_KEY_CONF = "spark.fundlake.surrogateSecret"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on `docs` using the `labels` table in `data_dir`, excluding the holdout set."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def surrogate_key(spark: SparkSession) -> bytes | None:
    """Return the pseudonymization key from the session's `SURROGATE_KEY_CONF`, or None if it is unset or empty."""
    return spark.conf.get(SURROGATE_KEY_CONF, "").encode() or None


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return each piece's sequence and offset."""
    path = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(
        _read_documents(spark, data_dir), path, SEQUENCE_TOKENS, END_ID
    ).drop("ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact duplicate group, after normalizing whitespace."""
    groups = exact_duplicate_groups(spark, f"{data_dir}/documents.parquet")
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII and credentials replaced by surrogates."""
    return replace_personal_data(_read_documents(spark, data_dir), surrogate_key(spark))


def bpe_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    encoded = encode_texts(
        _read_documents(spark, data_dir),
        tokenizer_path(RANK_FILE, tokenizer_dir),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document has enough words and a compression ratio typical of similar-length documents."""
    docs = _read_documents(spark, data_dir)
    rules = fit_bands(
        docs, reach=BAND_REACH, steps_per_doubling=BAND_STEPS, headroom=BAND_HEADROOM
    )
    results = apply_compression_rules(docs, rules).drop("text", "chunk_ratios")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, with a holdout flag for model evaluation."""
    docs = _read_documents(spark, data_dir)
    return score_quality(docs, quality_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component (edges: Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of at least 400 bytes, and hash the remaining bytes."""
    num_bytes = length(text_bytes()).cast("long")
    return remove_repeated_substrings(
        _read_documents(spark, data_dir), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a position in one of 24 shards balanced by byte size. Slot maps are stored in `map_dir`."""
    docs_with_slots = with_slots(_read_documents(spark, data_dir)).withColumn(
        "text_crc32", crc32(text_bytes())
    )
    records = scratch_table(docs_with_slots.drop("text"), "records")
    return assign_shards(
        records, rebalance(records, map_dir or scratch_dir(spark, "slot-maps"), SHARDS)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )
