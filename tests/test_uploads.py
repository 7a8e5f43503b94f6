"""Tests for the upload log against hand-computed results. The files, including malformed lines, are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from fundlake.quality.queries import branch_upload_register, reconcile_branch_uploads
from tests.support import records, run_sql, to_sorted_tuples, write_feeds

TRANSACTION_HEADER = "transaction_id,amount,investor_id,amfi_code,transaction_type,transaction_date,kyc_status"


def make_csv_line(
    transaction_id: str, amount: str, kyc_status: str = "Verified"
) -> str:
    return f"{transaction_id},{amount},I1,1,sip,2/1/2024,{kyc_status}"


def backwards(text: str) -> str:
    return ",".join(reversed(text.split(",")))


def make_upload_rows(
    upload_id: int, file_name: str, day: int, *lines: str
) -> list[dict]:
    metadata = {
        "upload_id": upload_id,
        "file_name": file_name,
        "received_at": datetime(2024, 2, day),
    }
    return [
        {**metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    branch_lines = [
        make_csv_line("B1", "10"),
        make_csv_line("B2", "-5"),
        make_csv_line("B3", "30"),
    ]
    feed_overlap_lines = [
        make_csv_line("T1", "100.0"),
        make_csv_line("T2", "7", "Pending"),
        make_csv_line("T3", "9"),
        make_csv_line("T4", "0"),
        make_csv_line("", "1"),
    ]
    upload_rows = [
        *make_upload_rows(9, "a.csv", 1, TRANSACTION_HEADER, *branch_lines),
        *make_upload_rows(
            8,
            "copy.csv",
            2,
            *map(backwards, [TRANSACTION_HEADER, *reversed(branch_lines)]),
        ),
        *make_upload_rows(
            7,
            "a.csv",
            3,
            TRANSACTION_HEADER,
            make_csv_line("B1", "11"),
            make_csv_line("B1", "12"),
            make_csv_line("B2", "5"),
            make_csv_line("B3", "x"),
            'B4,"4',
        ),
        *make_upload_rows(1, "fed.csv", 4, TRANSACTION_HEADER, *feed_overlap_lines),
        *make_upload_rows(
            2, "fed.csv", 4, " ", TRANSACTION_HEADER, *feed_overlap_lines, ""
        ),
        *make_upload_rows(3, "header.csv", 5, TRANSACTION_HEADER),
        *make_upload_rows(4, "blank.csv", 6, ""),
        *make_upload_rows(
            5, "twice.csv", 1, TRANSACTION_HEADER, *branch_lines, *branch_lines
        ),
    ]
    feed_rows = records(
        "transaction_id amount state",
        ("T1", "-1", "Goa"),
        ("T1", "100", "Goa"),
        ("T1", "55", "Goa"),
        ("T2", "8", None),
        ("T3", "N/A", None),
        ("T4", "4", None),
        (None, "1", None),
    )
    return write_feeds(
        tmp_path_factory.mktemp("uploads"),
        branch_upload_lines=upload_rows[::-1],
        investor_transactions=feed_rows,
    )


def test_register_distinguishes_duplicate_uploads_from_revisions(wide_spark, data_dir):
    register_df = branch_upload_register(wide_spark, data_dir).drop("received_at")
    assert to_sorted_tuples(register_df) == [
        (1, "fed.csv", 5, 0, 1, 4, None, None, "new"),
        (2, "fed.csv", 5, 0, 1, 4, 1, 1, "repeat"),
        (3, "header.csv", 0, 0, 0, 0, None, None, "empty"),
        (4, "blank.csv", 0, 0, 0, 0, None, None, "empty"),
        (5, "twice.csv", 6, 0, 2, 4, None, None, "new"),
        (7, "a.csv", 5, 1, 1, 3, None, 9, "revision"),
        (8, "copy.csv", 3, 0, 1, 2, 9, None, "repeat"),
        (9, "a.csv", 3, 0, 1, 2, None, None, "new"),
    ]


def test_reconciles_latest_valid_record_against_cleaned_feed(wide_spark, data_dir):
    columns = "transaction_id amount upload_id times_sent was_revised reason feed_pos status differing_columns"
    assert to_sorted_tuples(
        reconcile_branch_uploads(wide_spark, data_dir), *columns.split()
    ) == [
        ("B1", 11.0, 7, 6, True, None, None, "branch_only", None),
        ("B2", 5.0, 7, 5, False, None, None, "branch_only", None),
        ("B3", 30.0, 8, 5, False, None, None, "branch_only", None),
        ("T1", 100.0, 2, 2, False, None, 2, "confirmed", None),
        ("T2", 7.0, 2, 2, False, None, 4, "contradicted", "amount,kyc_status"),
        ("T3", 9.0, 2, 2, False, None, 5, "mends_feed", None),
        ("T4", 0.0, 2, 2, False, "non_positive", 6, "invalid", None),
    ]


def test_register_line_counts_match_sample(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    count_sql = "SELECT upload_id, count(*) FILTER (trim(line_text, ' ') <> '') AS n FROM branch_upload_lines GROUP BY 1"
    expected = {
        row["upload_id"]: max(row["n"] - 1, 0)
        for row in run_sql(sample_dir, count_sql).to_pylist()
    }
    register = branch_upload_register(spark, sample_dir).collect()
    assert {
        row.upload_id: row.malformed_lines + row.rejected_lines + row.valid_lines
        for row in register
    } == expected
