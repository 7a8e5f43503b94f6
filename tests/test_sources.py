"""Tests for feed readers, CSV handling and the table store. All malformed files and garbled text are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from fundlake.operators.running import MAX_GROUP_ROWS_SETTING
from fundlake.sources import csv_files
from fundlake.sources import store as store_module
from fundlake.sources.csv_lines import parse_csv_lines, read_lines
from fundlake.sources.feeds import (
    MALFORMED_DIR_SETTING,
    NAV_HISTORY,
    FeedError,
    read_feed,
)
from fundlake.sources.store import (
    DELETED_COL,
    PARTITION_COL,
    Layout,
    MissingTableError,
    Store,
)
from tests.support import make_df, to_sorted_tuples

KEY_VALUE_SCHEMA = "key bigint, value string"
NAV_HEADER = "amfi_code,scheme_name,nav_date,nav"


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = Random(8)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "\u00e9",
        " ",
        "\ufeff",
        "\U0001f600",
        "N/A",
    ]
    texts = [
        None,
        "",
        "x" * 100_000,
        *["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)],
    ]
    rows = [(text, number, text) for number, text in enumerate(texts)]
    df = make_df(spark, "first string, number bigint, last string", rows)
    assert to_sorted_tuples(
        Store(spark, str(tmp_path)).replace("t", df, "csv")
    ) == to_sorted_tuples(df)


def test_csv_feeds_are_read_by_header_name_in_file_order(spark, tmp_path):
    (tmp_path / "nav_history.csv").write_bytes(
        b"\xef\xbb\xbfnav,extra,nav_date,scheme_name,amfi_code\r\n"
        b' 1.5,x,1/2/2024,"A, ""B""",7\r\nN/A,,,,none\r\n2,,,,8.0\r\n'
    )
    assert to_sorted_tuples(read_feed(spark, str(tmp_path), NAV_HISTORY)) == [
        (1, 7, 'A, "B"', "1/2/2024", " 1.5", None),
        (2, None, None, None, "N/A", None),
        (3, 8, None, None, "2", None),
    ]


@pytest.fixture
def session(spark):
    """Return a session that splits files of only a few kilobytes into multiple partitions."""
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    small_split_session.conf.set(MAX_GROUP_ROWS_SETTING, "40")
    return small_split_session


@pytest.mark.parametrize("is_split", [True, False])
def test_multiline_records_with_mixed_line_endings_parse_at_any_split_size(
    spark, session, tmp_path, is_split
):
    rng = Random(3)
    tokens = ['"', ",", "\n", "\r\n", "\r", " ", "a", '",', '\n"']
    rows = [
        (n, *["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3)])
        for n in range(1, 1001)
    ]
    with (tmp_path / "nav_history.csv").open("w", newline="") as file:
        file.write(f"{NAV_HEADER}\r\n")
        csv.writer(file, lineterminator="\r\n").writerows(rows[:500])
        csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
            rows[500:]
        )
    read_session = session if is_split else spark
    actual_df = read_feed(read_session, str(tmp_path), NAV_HISTORY)
    assert to_sorted_tuples(actual_df, "feed_pos", *NAV_HEADER.split(",")) == [
        (row[0], *row) for row in rows
    ]
    partition_count = (
        read_lines(read_session, str(tmp_path))
        .select(spark_partition_id())
        .distinct()
        .count()
    )
    assert (partition_count > 1) == is_split


def test_column_order_is_resolved_per_file(spark, tmp_path):
    feed_dir = tmp_path / "nav_history.csv"
    feed_dir.mkdir()
    (feed_dir / "a.csv").write_text(f"{NAV_HEADER}\n1,Alpha,day,10\n")
    (feed_dir / "b.csv").write_text(
        'nav,remark,nav_date,scheme_name,amfi_code\n\n20,x,,"",2'
    )
    actual = to_sorted_tuples(read_feed(spark, str(tmp_path), NAV_HISTORY))
    assert actual == [(1, 1, "Alpha", "day", "10", None), (2, 2, "", None, "20", None)]
    (feed_dir / "c.csv").write_text(f"feed_pos,{NAV_HEADER}\n")
    with pytest.raises(FeedError, match="a.csv lacks the required columns feed_pos"):
        read_feed(spark, str(tmp_path), NAV_HISTORY)


def test_unclosed_quote_raises_or_quarantines_only_malformed_records(session, tmp_path):
    edge_case_lines = {
        10: '10,"Open,day,1',
        50: '50,"Two\nlines",day,1',
        70: "70,too,many,fields,1",
    }
    lines = [edge_case_lines.get(n, f"{n},Alpha,day,1") for n in range(1, 201)]
    (tmp_path / "nav_history.csv").write_text("\n".join([NAV_HEADER, *lines]))
    with pytest.raises(
        FeedError,
        match="2 malformed records, the first in line 11 of .*nav_history.csv",
    ):
        read_feed(session, str(tmp_path), NAV_HISTORY)
    session.conf.set(MALFORMED_DIR_SETTING, str(tmp_path / "malformed"))
    actual = to_sorted_tuples(
        read_feed(session, str(tmp_path), NAV_HISTORY), "amfi_code"
    )
    assert actual == [(n,) for n in range(1, 201) if n not in (10, 70)]
    malformed_df = session.read.parquet(f"{tmp_path}/malformed/*")
    assert to_sorted_tuples(malformed_df, "line_no", "line_text") == [
        (11, edge_case_lines[10]),
        (72, edge_case_lines[70]),
    ]


def test_write_csv_limits_records_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_FILE_RECORDS", 40)
    csv_files.write_csv(spark.range(100).coalesce(1), str(tmp_path / "out"))
    assert [
        len(part.read_text().splitlines())
        for part in sorted(tmp_path.glob("out/*.csv"))
    ] == [41, 41, 21]


def test_row_order_is_preserved_across_files_and_splits(session, tmp_path):
    feed_dir = tmp_path / "nav_history.csv"
    feed_dir.mkdir()
    for name, codes in (("a.csv", range(1, 301)), ("b.csv", range(301, 1201))):
        (feed_dir / name).write_text(
            "amfi_code,scheme_name,nav_date,nav\n"
            + "".join(f"{n},name,day,1\n" for n in codes)
        )
    feed_df = read_feed(session, str(tmp_path), NAV_HISTORY)
    assert to_sorted_tuples(feed_df, "feed_pos", "amfi_code") == [
        (n, n) for n in range(1, 1201)
    ]
    lines = read_lines(session, str(feed_dir)).filter(
        col("file_name").endswith("b.csv") & (col("line_no") > 1)
    )
    assert to_sorted_tuples(lines, "line_no", "line_text") == [
        (n - 299, f"{n},name,day,1") for n in range(301, 1201)
    ]


def test_missing_feed_or_column_raises_feed_error(spark, tmp_path):
    with pytest.raises(
        FeedError, match="neither nav_history.parquet nor nav_history.csv"
    ):
        read_feed(spark, str(tmp_path), NAV_HISTORY)
    (tmp_path / "nav_history.csv").write_text("amfi_code,nav\n1,2\n")
    with pytest.raises(
        FeedError, match="lacks the required columns scheme_name, nav_date"
    ):
        read_feed(spark, str(tmp_path), NAV_HISTORY)
    make_df(spark, "amfi_code bigint", [(1,)]).write.parquet(
        str(tmp_path / "nav_history.parquet")
    )
    with pytest.raises(FeedError, match="lacks the required columns feed_pos"):
        read_feed(spark, str(tmp_path), NAV_HISTORY)


def test_malformed_line_does_not_affect_other_lines(spark):
    long_value = 'x"",' * 50_000
    texts = [
        "",
        '\ufeff"b",a,a',
        '"open,1',
        "short",
        '"1,""2""",\\,z',
        "1,2,3,4",
        "  ",
        'x"y,1',
        '"N/A", 5',
        f'"{long_value}"',
    ]
    lines = make_df(
        spark,
        "file_name string, line_no bigint, line_text string",
        [("f", *line) for line in enumerate(texts, 1)],
    )
    assert to_sorted_tuples(
        parse_csv_lines(lines, ["a", "b", "c"]),
        "line_no",
        "a",
        "b",
        "c",
        "is_malformed",
    ) == [
        (3, None, None, None, True),
        (4, None, "short", None, False),
        (5, "\\", '1,"2"', None, False),
        (6, None, None, None, True),
        (8, None, None, None, True),
        (9, " 5", None, None, False),
        (10, None, 'x",' * 50_000, None, False),
    ]


def test_readers_see_only_published_tables(spark, tmp_path):
    root = str(tmp_path)
    writer = Store(spark, root)
    writer.replace("t", make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    with pytest.raises(MissingTableError):
        Store(spark, root).read("t")
    writer.publish()
    snapshot_reader = Store(spark, root)
    writer.replace("t", make_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]))
    assert to_sorted_tuples(Store(spark, root).read("t")) == [(1, "old")]
    writer.publish()
    assert to_sorted_tuples(Store(spark, root).read("t")) == [(2, "new")]
    assert to_sorted_tuples(snapshot_reader.read("t")) == [(1, "old")]
    with pytest.raises(FileExistsError):
        snapshot_reader.publish()


@pytest.mark.parametrize(("size", "is_rewritten"), [(3, True), (20_000, False)])
def test_upserts_deletes_and_appends_match_dict_semantics(
    spark, tmp_path, monkeypatch, size, is_rewritten
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 3)
    rng, store, expected = (
        Random(9),
        Store(spark, str(tmp_path)),
        {key: f"first {key}" for key in range(size)},
    )
    store.upsert("t", make_df(spark, KEY_VALUE_SCHEMA, expected.items()), ["key"])
    (base_dir,) = store.folders()["t"]
    for step in range(7):
        changes = [
            (key, f"v{step}", rng.random() < 0.4)
            for key in rng.sample([None, *range(7)], 4)
        ]
        store.upsert(
            "t",
            make_df(spark, f"{KEY_VALUE_SCHEMA}, {DELETED_COL} boolean", changes),
            ["key"],
        )
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert dict(to_sorted_tuples(store.read("t"))) == {
            key: value for key, value in expected.items() if value
        }
    reinserted_rows = [
        (key, "again") for key, value in expected.items() if value is None
    ]
    store.append("t", make_df(spark, KEY_VALUE_SCHEMA, reinserted_rows))
    store.publish()
    assert dict(
        to_sorted_tuples(Store(spark, str(tmp_path)).read("t"))
    ) == expected | dict(reinserted_rows)
    assert reinserted_rows and len(store.folders()["t"]) <= 4
    assert (base_dir not in store.folders()["t"]) == is_rewritten and Path(
        base_dir
    ).is_dir()


@pytest.mark.parametrize(
    "layout", [None, Layout("key % 2", ["key"])], ids=["flat", "partitioned"]
)
def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch, layout):
    monkeypatch.setattr(store_module, "MAX_PARTS", 4)
    store = Store(spark, str(tmp_path))
    store.replace(
        "t",
        make_df(spark, KEY_VALUE_SCHEMA, [(key, "bulk") for key in range(1, 5001)]),
        layout=layout,
    )
    (base_dir,) = store.folders()["t"]
    for _ in range(9):
        store.append(
            "t",
            make_df(spark, KEY_VALUE_SCHEMA, [(store.next_key("t", "key"), "added")]),
        )
        assert len(store.folders()["t"]) <= 4 and base_dir in store.folders()["t"]
    assert to_sorted_tuples(store.read("t"), "key") == [
        (key,) for key in range(1, 5010)
    ]
    assert store.read("t", col(PARTITION_COL) == 0).count() == (
        2504 if layout else 5009
    )
