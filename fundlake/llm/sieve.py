"""Bloom filter joins: match documents against a selective lookup table without shuffling the whole corpus.

The lookup table grows with the corpus, so it is never broadcast. A paged Bloom filter of its keys, with a fixed
maximum size, is broadcast instead. Only rows that pass the filter are shuffled for the exact join. If the table
outgrows the filter, the false positive rate rises, which costs time but does not change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from fundlake.scratch import scratch_table

# Each page is a 4 kB Spark bitmap, so the filter takes at most 64 MB.
_PLACE_BITS, MAX_PAGES = 15, 16_384
_PAGE_BITS = 1 << _PLACE_BITS
# The false positive rate is about 1 in 400 up to 33 million keys, and 1 in 13 at 100 million.
_BITS_PER_KEY, _PROBES = 16, 4


def _bit_positions(key_hash: Column) -> list[Column]:
    return [
        shiftright(key_hash, probe * _PLACE_BITS).bitwiseAND(_PAGE_BITS - 1)
        for probe in range(_PROBES)
    ]


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = substring(bitmap, (shiftright(position, 3) + 1).cast("int"), 1)
    return (
        bit_get(conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1
    )


class BloomFilteredTable:
    """A lookup table with a unique `key`, eagerly materialized as `listed`, and a Bloom filter of its keys.

    DataFrames joined to it must have a `key` column of the same type. As in any join, null keys never match.
    """

    def __init__(self, lookup: DataFrame, key: str, max_pages: int = MAX_PAGES):
        self.listed = scratch_table(lookup, "listed")
        self._key = key
        self._page_count = min(
            self.listed.count() * _BITS_PER_KEY // _PAGE_BITS + 1, max_pages
        )
        key_hash = xxhash64(self.listed[key])
        # Shuffle before aggregating: hashes spread evenly and are far smaller than each task's sparse partial bitmaps.
        hashes = self.listed.select(
            self._page(key_hash).alias("page"), key_hash.alias("hash")
        ).repartition("page")
        bits = hashes.select(
            "page", explode(array(*_bit_positions(col("hash")))).alias("place")
        )
        self._pages = scratch_table(
            bits.groupBy("page").agg(bitmap_construct_agg("place").alias("bits")),
            "pages",
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the Bloom filter (all matches plus some false positives), without a shuffle."""
        return self._sifted(df, "left_semi")

    def matching(self, df: DataFrame) -> DataFrame:
        """Inner join `df` to the lookup table, adding the table's other columns."""
        return self.suspects(df).join(self.listed.hint("merge"), self._key)

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup table (anti join). Scans `df` twice."""
        false_positives = self.suspects(df).join(
            self.listed.hint("merge"), self._key, "left_anti"
        )
        return self._sifted(df, "left_anti").unionByName(false_positives)

    def _page(self, key_hash: Column) -> Column:
        return pmod(xxhash64(key_hash), lit(self._page_count))

    def _sifted(self, df: DataFrame, how: str) -> DataFrame:
        key_hash = xxhash64(df[self._key])
        pages = broadcast(self._pages)
        bit_checks = [
            _is_bit_set(pages["bits"], position)
            for position in _bit_positions(key_hash)
        ]
        return df.join(pages, [self._page(key_hash) == pages["page"], *bit_checks], how)
