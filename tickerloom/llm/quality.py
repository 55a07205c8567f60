"""Quality classifier: an additive model with pairwise terms over document-level text features."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tickerloom.llm.additive_model import AdditiveModel, BoostingConfig, fit
from tickerloom.llm.batches import apply_kernel
from tickerloom.llm.labelled import sample_labelled_documents
from tickerloom.llm.text_features import FEATURES, extract_text_features
from tickerloom.llm.texts import sanitise_text

QUALITY_THRESHOLD = 0.5
EXAMPLES_PER_CLASS = 10_000


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = EXAMPLES_PER_CLASS,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train on up to ``max_per_class`` documents per class, given by ``doc_id`` and ``label``.

    Features are extracted on the executors, so only ``FEATURES`` are collected. With no labelled
    text the model scores 0.5, and with a single class it is biased towards that class.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    features = apply_kernel(
        sanitise_text(), lambda: extract_features, "array<double>"
    ).alias("features")
    sample_df = sample_labelled_documents(documents, labels, max_per_class).select(
        "draw", "label", features
    )
    examples = sample_df.toArrow().sort_by("draw")
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit(feature_matrix, examples["label"].to_numpy(), boosting_config)


def quality_score(model: AdditiveModel, text_col: str = "text") -> Column:
    """Return the probability that a text is high quality, or 0 if it is null or has no words.

    The score depends only on the full text, so other columns, ties and duplicate rows cannot affect
    it. Returning a column expression avoids name collisions, and an empty DataFrame stays empty.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        return pa.array(
            model.probabilities(features) * (features[:, FEATURES.index("words")] > 0)
        )

    return apply_kernel(sanitise_text(text_col), lambda: score_batch, "double")
