"""Toxicity from class-conditional Kneser-Ney models.

One model is learnt from documents labelled toxic, one from the ordinary ones
(see ``expressions``).  A document is judged by the difference of its
log-likelihoods per word, and by how much its clearest expressions say, so that
a long text with few insults is still found.  A logistic function turns this
into a probability.  It is fitted on labelled documents that the models have
not counted, so that it does not trust them too much.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webframes.llm.expressions import expression_weights, speaking
from webframes.llm.word_tables import sample_by_class, sigmoid
from webframes.operators.joins import join_small
from webframes.session import checkpoint_root

#: Labelled documents of each class that the final logistic function is fitted on.
CALIBRATION_ROWS = 10_000
#: One labelled document in this many is kept for that fit.
CALIBRATION_PART = 5
FEATURES = ("average", "strongest", "clearly", "clear_share")


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and intercept by Newton's method with a small ridge penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-2] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = sigmoid(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(weights)),
                               x.T @ (y - p) - ridge @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, may_learn: str | Column = "true") -> DataFrame:
    """Probability that each row of ``docs`` (doc_id, text) is toxic.

    ``labels`` holds doc_id and toxic (0 or 1; null rows are ignored, and a
    document with both labels counts as toxic).  Only documents for which
    ``may_learn``, a condition on doc_id, holds are learnt from.  Returns
    doc_id, the four measures of ``FEATURES`` and score, one row per input row.

    A null or empty text is scored as one that speaks for neither model.  If
    the documents kept for the last fit do not have labels of both classes,
    every score is the share of toxic labels among them, or 0 without any.
    """
    checkpoint_root(docs.sparkSession)
    known = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).filter(may_learn)
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    apart = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(CALIBRATION_PART)) == 0
    labelled = (join_small(docs.select("doc_id", "text"), known.filter(~apart), "doc_id")
                .filter(F.col("text").isNotNull()).select("text", "toxic"))
    judged = speaking(docs, expression_weights(labelled)).checkpoint()
    sample = np.array([tuple(r) for r in sample_by_class(
        judged.join(known.filter(apart), "doc_id"), "toxic", "doc_id", CALIBRATION_ROWS)
        .select(*FEATURES, F.col("toxic").cast("double")).collect()]).reshape(-1, len(FEATURES) + 1)
    if len(set(sample[:, -1])) < 2:
        return judged.withColumn("score", F.lit(float(sample[:, -1].mean()) if len(sample) else 0.0))
    *weights, bias = _fit_logistic(sample[:, :-1], sample[:, -1]).tolist()
    odds = sum((F.col(c) * w for c, w in zip(FEATURES, weights)), F.lit(bias))
    return judged.withColumn("score", 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), odds))))
