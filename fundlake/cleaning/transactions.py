"""Cleaner for the transaction feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fundlake.cleaning.cleaner import Cleaner
from fundlake.functions import built_once
from fundlake.functions.dates import parse_date
from fundlake.functions.numbers import parse_number
from fundlake.functions.text import null_if_missing, standardize_label
from fundlake.operators.constraints import assert_allowed_values
from fundlake.operators.joins import with_bloom_filter_flag
from fundlake.operators.screening import REASON_COL, Rules, filter_accepted
from fundlake.operators.selection import first_k_per_key
from fundlake.sources.feeds import INVESTOR_TRANSACTIONS, POSITION_COL

TRANSACTION_TYPES = ("SIP", "Lumpsum", "Redemption")
KYC_STATUSES = ("Verified", "Pending", "Rejected")

# For each label column, maps the accepted spellings (trimmed and lowercased) to their canonical labels.
LABEL_SYNONYMS = {
    "transaction_type": {
        "sip": "SIP",
        "s.i.p.": "SIP",
        "lumpsum": "Lumpsum",
        "lump sum": "Lumpsum",
        "redemption": "Redemption",
        "redeem": "Redemption",
    },
    "kyc_status": {
        "verified": "Verified",
        "kyc verified": "Verified",
        "pending": "Pending",
        "rejected": "Rejected",
    },
}


class TransactionCleaner(Cleaner):
    """Produces one row per transaction ID, with standardized labels, a valid date and a positive amount.

    Validation runs before deduplication, so the first valid row is kept. All null IDs are treated as a single key.
    """

    feed = INVESTOR_TRANSACTIONS
    keys = ("transaction_id",)
    columns = tuple(INVESTOR_TRANSACTIONS.content)

    @property
    @built_once
    def parsed(self) -> dict[str, Column]:
        labels = {
            name: standardize_label(name, synonyms)
            for name, synonyms in LABEL_SYNONYMS.items()
        }
        return {
            **labels,
            "transaction_date": parse_date("transaction_date"),
            "amount": parse_number("amount"),
        }

    @property
    @built_once
    def derived(self) -> dict[str, Column]:
        return {
            name: null_if_missing(name)
            for name in ("transaction_id", "investor_id", "state")
        }

    @property
    @built_once
    def rules(self) -> Rules:
        return {
            "unmapped_type": col("transaction_type").isNull(),
            "unmapped_kyc": col("kyc_status").isNull(),
            "bad_date": col("transaction_date").isNull(),
            "non_positive": col("amount") <= 0,
            "no_amount": col("amount").isNull(),
        }

    def first_copies(self, validated: DataFrame) -> DataFrame:
        """Deduplicate with a per-key limit, which is twice as fast as per-column aggregates on string-heavy rows."""
        return first_k_per_key(
            filter_accepted(validated), self.keys, [POSITION_COL], 1, "_copy"
        ).drop("_copy")

    def for_export(self, traced: DataFrame) -> DataFrame:
        """Return the clean rows, failing the write on an unknown KYC status because compliance reads these files.

        `traced` is cheap to rescan, so duplicate IDs are found first and only rows that may be duplicates are sorted.
        """
        duplicate_keys = (
            filter_accepted(traced).groupBy(*self.keys).count().filter(col("count") > 1)
        )
        flagged = with_bloom_filter_flag(
            traced, duplicate_keys, self.keys, "_may_repeat"
        )
        maybe_duplicate = col("_may_repeat")
        deduplicated = filter_accepted(flagged.filter(~maybe_duplicate)).unionByName(
            self.first_copies(flagged.filter(maybe_duplicate))
        )
        return assert_allowed_values(
            self._finish(deduplicated), "kyc_status", KYC_STATUSES
        )

    def count(self, traced: DataFrame) -> DataFrame:
        return self._count_screened(
            traced, {rule: col(REASON_COL) == rule for rule in self.rules}
        )
