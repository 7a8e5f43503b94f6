"""Tests for suffix sorting and repeated substring removal against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.llm.repeats import remove_repeated_substrings
from fundlake.llm.suffix_array import SuffixSorter, difference_cover
from tests.llm.brute_force import reference_strip_repeats
from tests.llm.samples import documents, edge_case_rows, generate_prose, rows_of


def assert_stripped(spark, rows: list[tuple], min_length: int, **options) -> list[dict]:
    result_rows = rows_of(
        remove_repeated_substrings(documents(spark, rows), min_length, **options),
        "spans",
    )
    expected = reference_strip_repeats(
        [(text or "").encode() for _, text in rows], min_length
    )
    actual = Counter(
        (row["doc_id"], row["text"], row["kept_bytes"], len(row["spans"]))
        for row in result_rows
    )
    assert actual == Counter((*row, *result) for row, result in zip(rows, expected))
    return result_rows


def test_difference_cover_generates_all_residues():
    for order in range(4):
        period, cover = difference_cover(order)
        assert set(np.subtract.outer(cover, cover).ravel() % period) == set(
            range(period)
        )


periodic_runs = st.tuples(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abc\0"]), st.integers(1, 170)
)


@settings(max_examples=120, deadline=None, database=None)
@given(st.lists(periodic_runs, min_size=1, max_size=5), st.sampled_from([50, 10_000]))
def test_sorted_buckets_concatenate_to_suffix_array(runs, max_bucket_size):
    text = b"".join(pattern * count for pattern, count in runs)
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
            np.arange(len(text)), max_bucket_size
        )
    )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    assert max(map(len, buckets)) <= max_bucket_size


def test_handles_edge_cases_and_repeats_at_length_threshold(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=2000))
    exact = letters[:400]
    short = letters[400:799]
    inner = letters[800:1250]
    split = letters[1300:1800]
    rows = edge_case_rows() + [
        (20, f"1{exact}2"),
        (21, f"3{exact}4"),
        (22, f"5{short}6"),
        (23, f"7{short}8"),
        (24, f"é{inner}-©{inner}"),
        (25, split[:250]),
        (26, split[250:]),
        (27, split),
        (28, "q" * 400),
        (29, "r" * 401),
        (30, "st" * 201),
    ]
    cleaned_texts = {
        row["doc_id"]: row["kept_text"] for row in assert_stripped(spark, rows, 400)
    }
    assert [cleaned_texts[doc_id] for doc_id in (20, 22, 24, 27, 28, 29)] == [
        "12",
        f"5{short}6",
        "�-�",
        split,
        "q" * 400,
        "",
    ]


def test_frequent_passage_exceeding_block_size_matches_brute_force(wide_spark):
    rng = random.Random(2)
    common_passage = generate_prose(9, 30)[:30]

    def generate_padding() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 25)))

    assert_stripped(
        wide_spark,
        [
            (n, generate_padding() + common_passage + generate_padding())
            for n in range(400)
        ],
        40,
        max_anchor_bytes=500,
    )


def test_remove_repeated_substrings_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
