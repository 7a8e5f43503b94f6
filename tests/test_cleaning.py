"""Tests for the individual cleaning rules, using synthetic dirty rows."""

from __future__ import annotations

import csv
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from fundlake.cleaning import CLEANERS, NAV, PERFORMANCE, TRANSACTIONS
from fundlake.plans import queries
from fundlake.sources.feeds import read_feed
from fundlake.sources.store import Store
from tests.support import make_feed_df, records, to_sorted_tuples, to_tuples

# Counters for conditions that do not drop the row from the feed.
NON_DROPPING_COUNTERS = {
    NAV: {"non_positive"},
    TRANSACTIONS: set(),
    PERFORMANCE: {
        "coerced_1y",
        "coerced_3y",
        "coerced_5y",
        "return_anomaly",
        "expense_out_of_range",
    },
}


def test_nav_cleaning_rules(spark):
    rows = records(
        "amfi_code nav_date nav",
        (1, "01/03/2024", None),
        (1, "2024-03-04", "10.5"),
        (1, "04-03-2024", "99"),
        (1, "05/03/2024", "-3"),
        (1, "2024-03-05", "77"),
        (1, "06-03-2024", "0"),
        (1, "11/03/2024", "NaN"),
        (1, "03/04/2024", "10.03125"),
        (1, "31/02/2024", "12"),
        (2, "2024-03-04", None),
        (None, "2024-03-04", "5"),
    )
    raw_df = make_feed_df(spark, NAV.feed, rows)
    filled = [(date(2024, 3, day), 10.5) for day in (1, 4, 5, 6, 11)]
    assert to_sorted_tuples(NAV.clean(raw_df), "nav_date", "nav") == [
        *filled,
        (date(2024, 4, 3), 10.0312),
    ]
    assert NAV.counters(raw_df).first().asDict() == {
        "raw_rows": 11,
        "clean_rows": 6,
        "bad_date": 1,
        "duplicate": 2,
        "non_positive": 2,
        "unfillable": 2,
    }
    assert to_sorted_tuples(
        NAV.rejected(raw_df), "feed_pos", "reason", "duplicate_of", "nav_date"
    ) == [
        (3, "duplicate", 2, "04-03-2024"),
        (5, "duplicate", 4, "2024-03-05"),
        (9, "bad_date", None, "31/02/2024"),
        (10, "unfillable", None, "2024-03-04"),
        (11, "unfillable", None, "2024-03-04"),
    ]


def test_transaction_cleaning_rules(spark):
    rows = records(
        "transaction_id transaction_type kyc_status transaction_date amount",
        ("T1", "S.I.P.", "KYC Verified", "02/01/2024", "100"),
        ("T1", "sip", "verified", "2024-01-03", "200"),
        ("T2", "redeem", "PENDING", "2024-01-04", "-5"),
        ("T2", "Lump Sum", "rejected", "05-01-2024", "50"),
        ("T3", "switch", "unknown", "junk", "0"),
        ("T4", "SIP", None, "2024-01-06", "10"),
        ("T5", "SIP", "Verified", "junk", "10"),
        ("T6", "SIP", "Verified", "2024-01-07", None),
        ("N/A", "SIP", "Verified", "2024-01-08", "1"),
        (None, "SIP", "Verified", "2024-01-09", "2"),
    )
    raw_df = make_feed_df(spark, TRANSACTIONS.feed, rows)
    assert to_sorted_tuples(TRANSACTIONS.clean(raw_df), *rows[0]) == [
        (None, "SIP", "Verified", date(2024, 1, 8), 1.0),
        ("T1", "SIP", "Verified", date(2024, 1, 2), 100.0),
        ("T2", "Lumpsum", "Rejected", date(2024, 1, 5), 50.0),
    ]
    assert dict(to_tuples(TRANSACTIONS.rejected(raw_df), "feed_pos", "reason")) == {
        2: "duplicate",
        3: "non_positive",
        5: "unmapped_type",
        6: "unmapped_kyc",
        7: "bad_date",
        8: "no_amount",
        10: "duplicate",
    }


def test_performance_cleaning_rules(spark):
    rows = records(
        "period_end_date returns_1y_pct returns_3y_pct returns_5y_pct expense_ratio_pct",
        ("31/01/2024", "-80", "150", "5", "0.1"),
        ("29-02-2024", "1", "2", "150.01", "2.5"),
        ("2024-03-31", "N/A", "2", "3", "1"),
        ("31/03/2024", "1", "2", "3", "2.51"),
        ("2024-04-30", "abc", "2", "3", "1"),
        ("2024-05-15", "1", "2", "3", None),
        ("15-05-2024", "-81", "2", "3", "0.09"),
    )
    raw_df = make_feed_df(spark, PERFORMANCE.feed, rows)
    columns = [
        "period_end_date",
        "expense_ratio_pct",
        "is_return_anomaly",
        "is_expense_ratio_out_of_range",
    ]
    assert to_sorted_tuples(PERFORMANCE.clean(raw_df), *columns) == [
        (date(2024, 1, 31), 0.1, False, False),
        (date(2024, 2, 29), 2.5, True, False),
        (date(2024, 3, 31), 2.51, False, True),
        (date(2024, 5, 15), None, False, False),
    ]
    assert PERFORMANCE.counters(raw_df).first().asDict() == {
        "raw_rows": 7,
        "clean_rows": 4,
        "coerced_1y": 1,
        "coerced_3y": 0,
        "coerced_5y": 0,
        "missing_return": 2,
        "return_anomaly": 2,
        "expense_out_of_range": 2,
        "bad_date": 0,
        "duplicate": 1,
    }


@pytest.mark.parametrize("cleaner", CLEANERS, ids=lambda cleaner: cleaner.feed.name)
def test_clean_and_rejected_rows_reconcile_with_raw_feed(spark, awkward_dir, cleaner):
    raw_df = read_feed(spark, awkward_dir, cleaner.feed)
    cleaned = to_tuples(cleaner.clean(raw_df), "feed_pos")
    rejected = to_tuples(cleaner.rejected(raw_df), "feed_pos", "reason")
    assert sorted(cleaned + [row[:1] for row in rejected]) == to_sorted_tuples(
        raw_df, "feed_pos"
    )
    counters = {
        name: n
        for name, n in cleaner.counters(raw_df).first().asDict().items()
        if name not in NON_DROPPING_COUNTERS[cleaner]
    }
    assert counters == {
        "raw_rows": raw_df.count(),
        "clean_rows": len(cleaned),
        **Counter(reason for _, reason in rejected),
    }


@pytest.mark.parametrize("cleaner", CLEANERS, ids=lambda cleaner: cleaner.feed.name)
def test_cleaning_is_idempotent_and_independent_of_partitioning(
    spark, data_root, cleaner
):
    raw_df = read_feed(spark, str(data_root / "sf0.001"), cleaner.feed)
    assert to_sorted_tuples(
        cleaner.clean(cleaner.clean(raw_df.repartition(7)))
    ) == to_sorted_tuples(cleaner.clean(raw_df))


def test_reads_branch_uploads_and_quarantines_malformed_lines(spark, tmp_path):
    upload = tmp_path / "branch_uploads" / "branch_1" / "monday.csv"
    upload.parent.mkdir(parents=True)
    upload.write_bytes(b'amount,transaction_id\r\n\r\n5,"B1\r\n7,B2\r\n')
    actual_df = queries.read_branch_csv_files(
        spark, str(tmp_path), str(tmp_path / "output")
    )
    assert to_sorted_tuples(actual_df, "line_no", "transaction_id", "amount") == [
        (3, None, None),
        (4, "B2", "7"),
    ]
    quarantine_df = Store(spark, str(tmp_path / "output")).read(
        "quarantine_branch_lines"
    )
    assert to_tuples(quarantine_df) == [(f"file:{upload}", 3, '5,"B1')]
