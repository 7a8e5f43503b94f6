"""Tests for the compression rules against reference metrics and for the classifier against held-out labels."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest

from fundlake.llm.attention import (
    AttentionPooling,
    encode,
    compute_gradients,
    init_weights,
)
from fundlake.llm.compression import (
    CompressionRules,
    fit_bands,
    apply_compression_rules,
)
from fundlake.llm.quality_model import (
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.samples import bag, documents, edge_case_rows, generate_prose, rows_of
from tests.support import make_df


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def generate_noise(seed: int, size: int) -> str:
    return base64.encodebytes(random.Random(seed).randbytes(size)).decode()


def test_word_metrics_match_reference(spark):
    rows = rows_of(apply_compression_rules(documents(spark, edge_case_rows())), "kept")
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert bag(rows, *columns) == Counter(
        (doc_id, *reference_quality_metrics(text or ""))
        for doc_id, text in edge_case_rows()
    )
    assert not any(row["kept"] for row in rows if row["base_failed"])


def test_bands_keep_prose_of_any_length_and_reject_extreme_compression_ratios(spark):
    padded_words = " ".join(f"{'na' * 30}{n}" for n in range(100))
    cases = [
        *[
            (generate_prose(n_words, n_words), None)
            for n_words in (50, 120, 1000, 20_000)
        ],
        (generate_prose(1, 49), "too_few_words"),
        (generate_prose(1, 40) * 3, "repeated_words"),
        (padded_words, "repetitive"),
        (generate_noise(1, 6000), "incompressible"),
        (f"{padded_words} {generate_noise(2, 5000)}", "bad_chunks"),
    ]
    actual = (
        apply_compression_rules(documents(spark, enumerate(text for text, _ in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.reason, row.kept) for row in actual] == [
        (reason, reason is None) for _, reason in cases
    ]


def generate_log_records(seed: int, n_lines: int) -> str:
    """Generate synthetic JSON log lines, which compress far better than prose."""
    rng = random.Random(seed)
    template = '{{"service":"price-loader","level":"info","event":"batch_stored","region":"west","rows":{}}}\n'
    return "".join(template.format(rng.randrange(10**6)) for _ in range(n_lines))


def test_fitted_bands_keep_unseen_in_domain_texts_and_reject_noise(spark):
    noise = [generate_noise(seed, 6000) for seed in range(12)]
    corpus = [generate_log_records(seed, 60 + seed) for seed in range(300)] + noise
    fitted_rules = fit_bands(
        documents(spark, [*enumerate(corpus), *edge_case_rows()]), min_documents=30
    )
    assert [length for length, _, _ in fitted_rules.bands] == [1024, 8192, 16384, 32768]
    unseen_df = documents(
        spark,
        enumerate([generate_log_records(n, n + 7) for n in (80, 150, 330)] + noise[:1]),
    )
    reasons = [
        [
            row.reason
            for row in apply_compression_rules(unseen_df, rules)
            .orderBy("doc_id")
            .collect()
        ]
        for rules in (CompressionRules(), fitted_rules)
    ]
    assert reasons == [
        ["repetitive"] * 3 + ["incompressible"],
        [None] * 3 + ["incompressible"],
    ]
    assert fit_bands(documents(spark, [])) == CompressionRules()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in init_weights(5, rng).items()
    }
    features = rng.normal(size=(9, 5))
    counts = np.array([1, 3, 5])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(params: dict) -> float:
        scores = AttentionPooling(params, encode(params, features), counts).scores
        return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))

    for name, gradient in compute_gradients(weights, features, counts, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(
            {**weights, name: weights[name] + step}
        ) - compute_loss({**weights, name: weights[name] - step})
        assert loss_delta == pytest.approx(2 * np.sum(gradient * step), rel=1e-4), name


def generate_prose_with_spam(seed: int) -> str:
    """Generate prose with one spam passage at a seed-dependent position."""
    n_prefix_words = seed % 7 * 80
    return f"{generate_prose(seed, n_prefix_words)} {'BUY!! NOW $$$ ' * 45} {generate_prose(-seed, 500 - n_prefix_words)}"


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rows = [
        (n, generate_prose(n, 560) if n % 2 else generate_prose_with_spam(n))
        for n in range(20, 180)
    ]
    labels = [(n, n % 2) for n in range(20, 180)] + [
        (None, 0),
        (21, None),
        (21, 1),
        (6, 1),
        (1, 0),
        (999, 0),
    ]
    return train_quality_model(
        documents(spark, rows + edge_case_rows()),
        make_df(spark, "doc_id bigint, quality int", labels),
    )


def test_attention_locates_spam_passage_in_unseen_documents(spark, model):
    unseen_rows = [
        (n, generate_prose(n, 560) if n % 2 else generate_prose_with_spam(n))
        for n in range(1000, 1040)
    ]
    for row in score_quality(
        documents(spark, unseen_rows), QualityModel.from_json(model.to_json())
    ).collect():
        assert (row.score >= 0.3) == bool(row.doc_id % 2)
        if not row.doc_id % 2:
            passages = np.array_split(
                np.frombuffer(row.text.encode(), np.uint8), len(row.attention)
            )
            assert b"$$$" in passages[np.argmax(row.attention)].tobytes()


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = rows_of(score_quality(documents(spark, edge_case_rows()), model), "score")
    assert bag(rows, "doc_id", "text") == Counter(edge_case_rows())
    assert all(
        0 <= row["score"] <= 1 and sum(row["attention"]) == pytest.approx(1, abs=1e-4)
        for row in rows
    )
    assert len({(row["text"] or "", row["score"]) for row in rows}) == len(
        {row["text"] or "" for row in rows}
    )
    retained_rows = rows_of(
        drop_low_quality(documents(spark, edge_case_rows()), model, 0.3)
    )
    assert bag(retained_rows, "doc_id", "text") == bag(
        [row for row in rows if row["score"] >= 0.3], "doc_id", "text"
    )


def test_empty_input_yields_empty_output_and_untrained_model(spark):
    empty_df = documents(spark, [])
    untrained_model = train_quality_model(
        empty_df, make_df(spark, "doc_id bigint, quality int", [])
    )
    assert (
        score_quality(documents(spark, [(1, "anything")]), untrained_model)
        .first()
        .score
        == 0.5
    )
    assert (
        score_quality(empty_df, untrained_model).collect()
        == apply_compression_rules(empty_df).collect()
        == []
    )
