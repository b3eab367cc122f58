"""Model scoring as column expressions.

A fitted logistic model is small (26 weights, means and scales and a bias),
so its numbers are written into the expression as literals: scoring is then
one generated arithmetic expression per row, with no join and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def clipped_sigmoid(z: Column) -> Column:
    """1 / (1 + exp(-z)) with z clipped to [-30, 30]; null for null, which ``greatest`` would skip."""
    clipped = F.least(F.greatest(z, F.lit(-30.0)), F.lit(30.0))
    return F.when(z.isNotNull(), F.lit(1.0) / (F.lit(1.0) + F.exp(-clipped)))


def linear_score(
    features: Column, weights: Sequence[float], mean: Sequence[float], scale: Sequence[float], bias: float
) -> Column:
    """z = sum_j w_j * (x_j - mean_j) / scale_j + b over a features array."""
    if not (len(weights) == len(mean) == len(scale)):
        raise ValueError("weights, mean and scale must have the same length")
    z = None
    for j, (w, m, s) in enumerate(zip(weights, mean, scale)):
        term = F.lit(float(w)) * (features[j] - F.lit(float(m))) / F.lit(float(s))
        z = term if z is None else z + term
    return z + F.lit(float(bias))


def risk_score_of(model: Column, features: Column, size: int) -> Column:
    """The same score for rows that carry their own model, a struct of weights, mean, scale and bias."""
    z = model["bias"]
    for j in range(size):
        z = z + model["weights"][j] * (features[j] - model["mean"][j]) / model["scale"][j]
    return clipped_sigmoid(z)


def risk_score(
    features: Column, weights: Sequence[float], mean: Sequence[float], scale: Sequence[float], bias: float
) -> Column:
    """Clipped sigmoid of the standardized linear score; null features give null."""
    return clipped_sigmoid(linear_score(features, weights, mean, scale, bias))


def decision(score: Column, threshold: float) -> Column:
    """'review' when the unrounded score reaches the threshold, else 'approve'."""
    return F.when(score >= F.lit(float(threshold)), F.lit("review")).when(score.isNotNull(), F.lit("approve"))


def uuid_from(*parts: Column) -> Column:
    """A UUID-shaped identifier from the SHA-256 of the parts (stable for equal parts)."""
    digest = F.sha2(F.concat_ws("\u001f", *[p.cast("string") for p in parts]), 256)
    return F.concat_ws("-", digest.substr(1, 8), digest.substr(9, 4), digest.substr(13, 4),
                       digest.substr(17, 4), digest.substr(21, 12))
