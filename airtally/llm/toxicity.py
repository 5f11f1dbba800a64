"""Toxicity scoring with two language models, trained on toxic and non-toxic text.

The only feature is a text's mean log-likelihood ratio per token. A logistic regression fitted to
the labelled sample maps it to a score between 0 and 1. Scoring does not require a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import RaggedArray
from airtally.llm.documents import bounded_sample, to_utf8_bytes
from airtally.llm.kneser_ney import fit_likelihood_ratios
from airtally.llm.scratch import save
from airtally.llm.tasks import BroadcastModel, apply_in_slices

# Keeps the coefficients finite when the classes are perfectly separable or one class is missing.
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A likelihood-ratio toxicity classifier. Create instances with `ToxicityModel.train`."""

    ratios: BroadcastModel
    intercept: float
    slope: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
        max_examples: int = 10_000,
    ) -> ToxicityModel:
        """Train on the full text of up to `max_examples` labelled documents, half per class.

        `labels` contains the id and a label of 1 or 0. Null ids, null labels and labels with no
        matching document are ignored. Duplicate ids count once, as toxic if any label is 1.
        With no training examples, any text containing words scores 0.5. With examples of only one
        class, it is scored as that class.
        """
        doc_labels = (
            labels.select(
                F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
            )
            .dropna()
            .groupBy("id")
            .agg(F.bool_or(F.col("label") == 1).alias("positive"))
        )
        toxic, non_toxic = (
            bounded_sample(
                doc_labels.where(F.col("positive") == is_toxic), "id", max_examples // 2
            )
            for is_toxic in (True, False)
        )
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        sampled = texts.join(F.broadcast(toxic.union(non_toxic)), "id")
        examples = save(
            sampled.groupBy("id", "positive").agg(F.max("text").alias("text"))
        )

        ratios = BroadcastModel(docs.sparkSession, fit_likelihood_ratios(examples))
        training_data = (
            examples.select(_mean_log_likelihood_ratio(ratios, "text"), "positive")
            .toArrow()
            .drop_null()
        )
        return cls(
            ratios,
            *_fit_logistic(*(column.to_numpy() for column in training_data.columns)),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, based solely on its full content.

        Text that is null or contains no words scores 0.
        """
        log_odds = self.intercept + self.slope * _mean_log_likelihood_ratio(
            self.ratios, text
        )
        return F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, unchanged."""
    return docs.where(model.score(text_col) < threshold)


def _mean_log_likelihood_ratio(ratios: BroadcastModel, text: Column | str) -> Column:
    def score_batch(texts: RaggedArray) -> pa.Array:
        return pa.array(ratios.value.per_piece(texts).round(12), from_pandas=True)

    return apply_in_slices(score_batch, to_utf8_bytes(text), "double")


def _fit_logistic(log_ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the logistic regression intercept and slope using Newton's method with step halving."""
    scale = log_ratios.std() if len(np.unique(log_ratios)) > 1 else np.inf
    features = np.column_stack([np.ones(len(log_ratios)), log_ratios / scale])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + _L2_PENALTY * weights @ weights

    weights = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + 2 * _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + 2 * _L2_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return float(weights[0]), float(weights[1] / scale)
