"""Tests for the predefined queries on the sample corpus and for the pipeline on synthetic data."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit

import corpus_pipeline
from fundlake.definitions import build_definition_sql
from fundlake.llm import queries
from fundlake.scratch import shared_dir
from tests.llm.brute_force import (
    reference_components,
    reference_fingerprint,
    reference_strip_repeats,
)
from tests.llm.samples import (
    documents,
    make_documents_table,
    edge_case_rows,
    generate_prose,
    rows_of,
)
from tests.support import assert_same_rows, to_sorted_tuples, to_tuples


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def read_column_by_id(path, column: str) -> dict:
    table = pq.read_table(path)
    return dict(sorted(zip(table["doc_id"].to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, bytes]:
    return {
        doc_id: text.encode()
        for doc_id, text in read_column_by_id(
            f"{folder}/documents.parquet", "text"
        ).items()
    }


def test_exact_duplicates_match_sql_definition(spark, folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(
            build_definition_sql("exact_duplicates")
        ).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, folder).toArrow(), expected)


def test_token_counts_match_encoding_and_packing(spark, folder, texts):
    counts = dict(to_tuples(queries.token_counts(spark, folder), "doc_id", "n_tokens"))
    round_trips = to_sorted_tuples(
        queries.bpe_round_trips(spark, folder), "doc_id", "n_tokens", "decoded_sha256"
    )
    assert round_trips == [
        (doc_id, counts[doc_id], sha256(text)) for doc_id, text in texts.items()
    ]
    assert (
        dict(
            to_tuples(
                queries.packed_pieces(spark, folder)
                .groupBy("doc_id")
                .agg(F.sum("length") - 1)
            )
        )
        == counts
    )


def test_simhash_components_match_brute_force(spark, folder, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text.decode()) for doc_id, text in texts.items()
    }
    groups = reference_components(set(fingerprints.values()), 2)
    min_ids = {
        value: min(doc_id for doc_id in fingerprints if fingerprints[doc_id] in group)
        for value, group in groups.items()
    }
    expected = [
        (doc_id, f"{value:016x}", min_ids[value])
        for doc_id, value in fingerprints.items()
    ]
    assert to_sorted_tuples(queries.simhash_components(spark, folder)) == expected


def test_repeated_passages_match_brute_force(spark, folder, texts):
    stripped = zip(texts.items(), reference_strip_repeats(list(texts.values()), 400))
    expected = [
        (n, len(text), len(text) - len(cleaned), spans, sha256(cleaned))
        for (n, text), (cleaned, spans) in stripped
    ]
    assert to_sorted_tuples(queries.repeated_passages(spark, folder)) == expected


def test_shard_sizes_are_balanced(spark, folder, texts):
    rows = queries.shard_assignments(spark, folder).collect()
    sizes = Counter()
    for row in rows:
        assert (row.size, row.text_crc32) == (
            len(texts[row.doc_id]) + 8,
            zlib.crc32(texts[row.doc_id]),
        )
        sizes[row.shard] += row.size
    assert len(rows) == len(texts) and sorted(sizes) == list(range(24))
    assert max(sizes.values()) <= 1.02 * min(sizes.values())


def test_only_texts_with_pii_are_modified(spark, folder, texts):
    for row in queries.texts_with_surrogates(spark, folder).collect():
        assert (row.text.encode() != texts[row.doc_id]) == (row.n_replaced > 0)
        assert "example.com" not in row.text and (
            row.n_replaced == 0 or any(map(str.isdigit, row.text))
        )


def test_quality_predictions_match_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = read_column_by_id(f"{folder}/labels.parquet", "quality")
    scores = queries.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    filter_results = to_tuples(
        queries.compression_verdicts(spark, folder).filter(~col("base_failed")),
        "doc_id",
        "kept",
    )
    assert all(kept for doc_id, kept in filter_results if labels.get(doc_id) == 1)


@pytest.mark.parametrize("copies", [0, 2000])
def test_compression_filter_rejects_symbol_padding_and_keeps_prose(
    spark, tmp_path, copies
):
    clean = [generate_prose(seed, 400 + seed) for seed in range(1200)]
    length_outliers = [generate_prose(1, 60), generate_prose(2, 20_000)]
    # Synthetic, deliberately corrupted texts: filler between words, and base64-encoded noise.
    fillers = ["||| ", "### ", "$$$ "]
    padded = [
        filler.join(generate_prose(n_words, n_words).split())
        for n_words in range(500, 1500, 100)
        for filler in fillers
    ]
    noise = base64.encodebytes(random.Random(1).randbytes(4000)).decode()
    near_duplicates = [
        f"{generate_prose(3, 800)} {noise[:400]} {i}" for i in range(copies)
    ]
    valid_texts = clean + length_outliers + near_duplicates
    pq.write_table(
        make_documents_table(enumerate([*valid_texts, *padded, noise])),
        tmp_path / "documents.parquet",
    )
    result_df = queries.compression_verdicts(spark, str(tmp_path))
    reasons = (
        [None] * len(valid_texts) + ["repetitive"] * len(padded) + ["incompressible"]
    )
    assert to_sorted_tuples(result_df, "doc_id", "reason", "kept") == [
        (n, reason, not reason) for n, reason in enumerate(reasons)
    ]


def run_pipeline(
    spark, tmp_path, rows: list[tuple], labels: dict[int, int]
) -> list[list[dict]]:
    """Run the corpus pipeline and return the rows written by each stage."""
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    label_columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), tmp_path / "labels.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))
    stages = [
        spark.read.parquet(str(path))
        for path in sorted((tmp_path / "output").iterdir())[:-1]
    ]
    assert [stage.dtypes for stage in stages] == [docs.dtypes] * 4
    return [*map(rows_of, stages), packed_df.toArrow().to_pylist()]


def test_pipeline_applies_every_stage(spark, tmp_path):
    high_quality = [(n, generate_prose(n)) for n in range(100, 160)]
    low_quality = [
        (n, generate_prose(n).upper().replace(" ", "!! ")) for n in range(200, 230)
    ]
    # The email address is synthetic.
    pii_row = (300, f"{generate_prose(300)} write to kim@mail.example.org today")
    long_text = generate_prose(301, 4000)
    duplicates = [
        (301, long_text),
        (302, long_text.replace(" ", "  ", 3)),
        (303, long_text.replace("a", "A", 3)),
    ]
    labels = {
        **{n: 1 for n, _ in high_quality[:40]},
        **{n: 0 for n, _ in low_quality[:20]},
    }
    stages = run_pipeline(
        spark,
        tmp_path,
        [*high_quality, *low_quality, pii_row, *duplicates, *edge_case_rows()],
        labels,
    )

    ids_by_stage = [
        {row["doc_id"] for row in rows if row["doc_id"] in range(100, 400)}
        for rows in stages
    ]
    retained_ids = {n for n, _ in high_quality} | {300, 301}
    assert ids_by_stage == [
        retained_ids | {302, 303},
        retained_ids | {303},
        retained_ids,
        retained_ids,
        retained_ids,
    ]
    (changed,) = [row for row in stages[3] if row not in stages[2]]
    assert (
        changed["doc_id"] == 300
        and "kim@" not in changed["text"]
        and changed["n_chars"] == len(changed["text"])
    )
    assert sum(piece["piece"] == 0 for piece in stages[4]) == len(stages[3])


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_append_stage(letter: str):
        def stage(spark, docs, sf_dir):
            calls.append(letter)
            return docs.withColumn("text", concat("text", lit(letter)))

        return letter, stage

    pq.write_table(make_documents_table([(1, "")]), tmp_path / "documents.parquet")
    run_args = spark, str(tmp_path), str(tmp_path / "output")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_append_stage("a")])
    corpus_pipeline.run(*run_args)
    # Simulate the partial output left when the second stage is killed mid-write.
    partial_file = tmp_path / "output" / "2_b" / "part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_bytes(b"PAR1")

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_append_stage, "abc")))
    for _ in range(2):
        assert to_tuples(corpus_pipeline.run(*run_args, resume=True)) == [(1, "abc")]
    assert calls == list("abc") and partial_file.read_bytes() == b"PAR1"
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(*run_args)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], {}) == [[]] * 5


def test_pipeline_leaves_no_temporary_corpus_copies(spark, tmp_path):
    scratch_dir = Path(urlparse(shared_dir(spark)).path)
    existing_paths = set(scratch_dir.iterdir())
    assert (
        len(
            run_pipeline(
                spark, tmp_path, [(n, generate_prose(n)) for n in range(5)], {}
            )[3]
        )
        == 5
    )
    leftover_prefixes = {
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.iterdir()) - existing_paths
    }
    assert not leftover_prefixes & {"landing", "scanned", "pieces"}


def test_packing_does_not_broadcast_piece_assignments(spark, folder, capsys):
    corpus_pipeline.pack_sequences(
        spark, documents(spark, [(1, generate_prose(1))]), folder
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
