"""Document quality classifier that applies attention pooling over all passages of a document.

Training uses a bounded sample of labelled documents, with passage features extracted on the executors. Scoring is a
single scan with no shuffle; the model (about 70 kB) is serialized in the task closure.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, length, lit, xxhash64

from fundlake.llm.attention import AttentionPooling, Weights, encode, fit
from fundlake.llm.batches import TextBatch
from fundlake.llm.corpus import (
    restore_columns,
    map_texts,
    row_key,
    text_bytes,
    nest_columns,
)
from fundlake.llm.passages import (
    NUM_FEATURES,
    split_into_passages,
    extract_passage_features,
)

_SAMPLE_TYPE = np.dtype("<f2")


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Trained network weights and the passage size used in training."""

    weights: Weights
    passage_bytes: int

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        weights = {name: values.tolist() for name, values in self.weights.items()}
        return json.dumps({"weights": weights, "passage_bytes": self.passage_bytes})

    @classmethod
    def from_json(cls, text: str) -> QualityModel:
        """Deserialize a model from the output of `to_json`."""
        payload = json.loads(text)
        return cls(
            {name: np.array(values) for name, values in payload["weights"].items()},
            payload["passage_bytes"],
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_document_bytes: int = 32_768,
    passage_bytes: int = 512,
    steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Train a quality classifier on the documents listed in `labels` (`doc_id`, `quality` 0 or 1).

    Samples up to `max_documents` labelled documents by id hash, then drops those longer than `max_document_bytes`.
    This limits the data collected to the driver to 130 MB by default. Null ids and labels are ignored, and multiple
    labels for a document are averaged. With no labelled documents, the model always predicts 0.5.
    """

    def extract_feature_bags(texts: TextBatch) -> list[list[bytes]]:
        passages, passage_counts = split_into_passages(texts, passage_bytes)
        return [
            [
                bag.tobytes()
                for bag in np.split(
                    extract_passage_features(passages).astype(_SAMPLE_TYPE),
                    np.cumsum(passage_counts)[:-1],
                )
            ]
        ]

    sampling_hash = xxhash64("doc_id", lit(seed))
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("quality").cast("double")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .orderBy(sampling_hash)
        .limit(max_documents)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    training_docs = labelled_docs.filter(length(text_bytes()) <= max_document_bytes)
    featurized = map_texts(
        training_docs, text_bytes(), "bag binary", lambda: extract_feature_bags
    )
    sample = (
        featurized.select(row_key().alias("key"), "label", "bag")
        .orderBy("key")
        .limit(max_documents)
        .toArrow()
    )
    serialized_bags = TextBatch.of(sample["bag"].combine_chunks())
    features = serialized_bags.data.view(_SAMPLE_TYPE).reshape(-1, NUM_FEATURES)
    passage_counts = serialized_bags.sizes // (NUM_FEATURES * _SAMPLE_TYPE.itemsize)
    return QualityModel(
        fit(features, passage_counts, sample["label"].to_numpy(), steps, seed),
        passage_bytes,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that a document is high quality, and `attention`, its per-passage weights.

    The score depends only on the full text, so duplicate rows score the same. Null or empty text is scored as one
    empty passage. Existing columns with those names are overwritten, others are kept, and empty input returns no rows.
    """
    weights = model.weights
    passage_bytes = model.passage_bytes

    def score_batch(texts: TextBatch) -> list:
        passages, passage_counts = split_into_passages(texts, passage_bytes)
        embeddings = np.concatenate(
            [
                encode(weights, extract_passage_features(batch))
                for batch in passages.batches()
            ]
        )
        pooling = AttentionPooling(weights, embeddings, passage_counts)
        offsets = np.append(pooling.firsts, len(embeddings)).astype(np.int32)
        # Round the scores because floating-point error in matrix products varies with batch size.
        return [
            pooling.scores.round(9),
            pa.ListArray.from_arrays(offsets, pooling.attention.astype(np.float32)),
        ]

    return map_texts(
        docs, text_bytes(), "score double, attention array<float>", lambda: score_batch
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows that score at least `min_score`, preserving the input columns."""
    return restore_columns(
        score_quality(nest_columns(docs), model).filter(col("score") >= min_score),
        docs.columns,
    )
