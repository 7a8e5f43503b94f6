"""Text quality rules based on the zstandard compression ratio.

The compression ratio of prose falls in a band that depends mostly on its length. Text far below the band is
repetitive, and text far above it is noise such as encoded data. A mix of prose and junk can have an overall ratio
inside the band, so fixed-size chunks are checked too.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    lit,
    log2,
    struct,
    when,
)
from zstandard import ZstdCompressor

from fundlake.llm.batches import TextBatch, in_range, is_space, expand_counts
from fundlake.llm.corpus import TextKernel, map_texts, text_bytes
from fundlake.llm.words import WordIndex
from fundlake.operators.screening import REASON_COL, with_reject_reason

RatioBands = tuple[tuple[int, float, float], ...]

# (length in bytes, min ratio, max ratio) for prose at level 3, where ratio is compressed size / raw size.
PROSE_BANDS = (
    (64, 0.45, 1.00),
    (128, 0.38, 1.00),
    (256, 0.32, 0.88),
    (512, 0.27, 0.80),
    (1024, 0.23, 0.73),
    (4096, 0.18, 0.65),
    (16384, 0.15, 0.60),
    (65536, 0.12, 0.57),
    (1048576, 0.08, 0.55),
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_RATIO_STEPS = 200
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, "
    "min_ratio double, max_ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long, "
    "mean_chunk_ratio double, chunk_ratios array<double>"
)


@dataclass(frozen=True)
class CompressionRules:
    """Quality thresholds that a document must meet.

    `bands` are interpolated over log length and are specific to the zstandard `level`. Scripts with three or more
    bytes per character compress less, so the upper bound rises with their share of the text, by up to `wide_allowance`.
    """

    bands: RatioBands = PROSE_BANDS
    level: int = 3
    wide_allowance: float = 0.15
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_word_metrics(texts: TextBatch) -> list:
    words = WordIndex(texts)
    is_continuation_byte = in_range(texts.data, 0x80, 0xBF)
    return [
        words.counts,
        texts.sizes - texts.tally(is_space(texts.data) | is_continuation_byte),
        texts.tally(_IS_SYMBOL[texts.data]),
        [_count_duplicate_lines(text) for text in texts.to_list()],
        words.repeated(3),
    ]


def _interpolate_bands(bands: RatioBands, sizes: np.ndarray) -> np.ndarray:
    lengths, *bounds = np.array(bands).T
    return np.array(
        [np.interp(np.log(sizes), np.log(lengths), bound) for bound in bounds]
    )


def _compute_ratio_bounds(
    bands: RatioBands, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max ratio for each size. Outside the range of `bands`, bounds widen with `PROSE_BANDS`."""
    low, high = _interpolate_bands(bands, sizes)
    clipped_sizes = np.clip(sizes, bands[0][0], bands[-1][0])
    low_scale, high_scale = _interpolate_bands(PROSE_BANDS, sizes) / _interpolate_bands(
        PROSE_BANDS, clipped_sizes
    )
    return low * np.minimum(low_scale, 1), np.minimum(
        high * np.maximum(high_scale, 1), 1
    )


def _compute_compression_metrics(
    texts: TextBatch, rules: CompressionRules, compressor: ZstdCompressor
) -> list:
    wide_char_offsets = np.flatnonzero(texts.data >= 0xE0)

    def get_ratios_and_bounds(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.maximum(ends - starts, 1)
        compressed_sizes = np.array(
            [
                len(compressor.compress(texts.data[start:end]))
                for start, end in zip(starts, ends)
            ]
        )
        n_wide = np.searchsorted(wide_char_offsets, ends) - np.searchsorted(
            wide_char_offsets, starts
        )
        low, high = _compute_ratio_bounds(rules.bands, sizes)
        return (
            np.minimum(compressed_sizes / sizes, 1),
            low,
            high + rules.wide_allowance * np.minimum(3 * n_wide / sizes, 1),
        )

    # Align the last chunk to the end of the text, overlapping the previous one, so all chunks have the same length.
    n_chunks = -(-texts.sizes // rules.chunk_bytes)
    text_indices, positions = expand_counts(n_chunks)
    ends = np.minimum(
        texts.offsets[text_indices] + (positions + 1) * rules.chunk_bytes,
        texts.offsets[text_indices + 1],
    )
    ratio, low, high = get_ratios_and_bounds(
        np.maximum(ends - rules.chunk_bytes, texts.offsets[text_indices]), ends
    )
    outlier_counts = [
        np.bincount(text_indices[mask], minlength=texts.rows)
        for mask in (ratio < low, ratio > high)
    ]
    mean_ratio = np.bincount(text_indices, ratio, texts.rows) / np.maximum(n_chunks, 1)
    chunk_ratios = np.split(ratio, np.cumsum(n_chunks))[:-1]
    return [
        *get_ratios_and_bounds(texts.offsets[:-1], texts.offsets[1:]),
        n_chunks,
        *outlier_counts,
        mean_ratio,
        chunk_ratios,
    ]


def apply_compression_rules(
    docs: DataFrame, rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Add quality metrics, a `kept` flag and a `reason` column with the first rule that each document fails.

    Words are delimited by ASCII whitespace. `word_chars` counts their characters, `n_symbols` counts characters in
    `#*$%&|<>`, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words
    in repeated trigrams. `base_failed` flags documents with too few words or too many repeated words.

    `ratio` is the full text's compression ratio, capped at 1, and must be between `min_ratio` and `max_ratio`
    inclusive. Null or empty text has no words or chunks and is rejected. Duplicate rows are evaluated independently.
    Output columns overwrite any with the same name, other columns are preserved, and empty input produces empty output.
    """

    def make_kernel() -> TextKernel:
        compressor = ZstdCompressor(level=rules.level)
        return lambda texts: _compute_word_metrics(
            texts
        ) + _compute_compression_metrics(texts, rules, compressor)

    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    n_bad_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    reject_conditions = {
        "too_few_words": too_short,
        "repeated_words": too_many_repeats,
        "repetitive": col("ratio") < col("min_ratio"),
        "incompressible": col("ratio") > col("max_ratio"),
        "bad_chunks": n_bad_chunks > rules.max_bad_chunk_share * col("n_chunks"),
    }
    evaluated_df = with_reject_reason(
        map_texts(docs, text_bytes(), _METRICS_SCHEMA, make_kernel), reject_conditions
    )
    return evaluated_df.withColumns(
        {"base_failed": too_short | too_many_repeats, "kept": col(REASON_COL).isNull()}
    )


def _merge_sparse_bins(histogram: list[Row], min_documents: int) -> list[list[Row]]:
    """Merge adjacent length bins until each has at least `min_documents`, adding any remainder to the last bin."""
    merged_bins, pending = [], []
    for _, cells in groupby(sorted(histogram), lambda cell: cell.length_step):
        pending += cells
        if sum(cell.documents for cell in pending) >= min_documents:
            merged_bins.append(pending)
            pending = []
    if merged_bins:
        merged_bins[-1] += pending
    return merged_bins


def _smooth_bands(bands: list[tuple[int, float, float]]) -> RatioBands:
    """Widen each band to the rolling median of up to five bands, so many duplicates at one length cannot narrow it.

    Bounds that decrease monotonically with length are unchanged, as are the first and last bands.
    """
    smoothed = []
    for index, (length, low, high) in enumerate(bands):
        radius = min(2, index, len(bands) - 1 - index)
        _, median_low, median_high = np.median(
            bands[index - radius : index + radius + 1], axis=0
        ).tolist()
        smoothed.append((length, min(median_low, low), max(median_high, high)))
    return tuple(smoothed)


def fit_bands(
    docs: DataFrame,
    rules: CompressionRules = CompressionRules(),
    reach: float = 4.0,
    min_documents: int = 100,
    steps_per_doubling: int = 1,
    headroom: float = 0.0,
) -> CompressionRules:
    """Return `rules` with bands fitted to `docs`, for a corpus that is not prose or that needs tighter bounds.

    Documents that pass the base rules are binned by length, with `steps_per_doubling` bins per power of two. Each has
    weight 1, and its chunks share another weight of 1 at the chunk length. Bands extend `reach` interquartile ranges
    beyond the quartiles, making them robust to a minority of junk. Names, numbers and quotations raise the ratio of
    valid text, especially in single chunks, so the upper bound exceeds its quartile by at least the fraction `headroom`.

    Bins with fewer than `min_documents` are merged with their neighbours. If the total is below that, as with empty
    input, the rules are returned unchanged. Only a histogram of at most 201 cells per bin is collected to the driver.
    """
    evaluated_df = apply_compression_rules(docs.select("text"), rules)
    size = F.length(text_bytes())
    doc_sample = struct(size.alias("size"), array("ratio").alias("ratios"))
    chunk_sample = struct(
        lit(rules.chunk_bytes).alias("size"), col("chunk_ratios").alias("ratios")
    )
    samples = when(size > rules.chunk_bytes, array(doc_sample, chunk_sample)).when(
        size > 0, array(doc_sample)
    )
    # Use decimals so the sum of the weights does not depend on aggregation order.
    weight = (1 / F.size("ratios")).cast("decimal(13,12)").alias("share")
    samples_df = evaluated_df.select(inline(when(~col("base_failed"), samples)))
    ratios_df = samples_df.select("*", weight).select(
        "size", "share", explode("ratios").alias("ratio")
    )
    histogram_df = ratios_df.groupBy(
        F.round(log2("size") * steps_per_doubling).cast("int").alias("length_step"),
        floor(col("ratio") * _RATIO_STEPS).alias("ratio_step"),
    ).agg(F.sum("share").cast("double").alias("documents"))
    bands = []
    for merged_bin in _merge_sparse_bins(histogram_df.collect(), min_documents):
        length_steps, ratio_steps, counts = np.array(merged_bin).T
        median_step = int(
            np.quantile(length_steps, 0.5, weights=counts, method="inverted_cdf")
        )
        quartiles = np.quantile(
            ratio_steps, [0.25, 0.75], weights=counts, method="inverted_cdf"
        )
        q1, q3 = ((quartiles + [0, 1]) / _RATIO_STEPS).tolist()
        margin = reach * (q3 - q1)
        min_ratio = max(q1 - margin, 0.0)
        max_ratio = min(q3 + max(margin, headroom * q3), 1.0)
        bands.append(
            (round(2 ** (median_step / steps_per_doubling)), min_ratio, max_ratio)
        )
    return replace(rules, bands=_smooth_bands(bands) or rules.bands)
