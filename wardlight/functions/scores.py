"""Numerically stable conversions from logits to classes, probabilities and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of a non-empty array of doubles."""
    return array_sum(values) / F.size(values)


def arg_max(values: Column) -> Column:
    """Return the zero-based index of the maximum value, using the lowest index on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def sigmoid(margin: Column) -> Column:
    """Convert a logistic model's margin to a probability."""
    return 1 / (1 + F.exp(-margin))


def logistic_loss(margin: Column, label: Column) -> Column:
    """Compute the log loss for a margin and a 0/1 label."""
    return (
        F.greatest(margin, F.lit(0.0)) - label * margin + F.log1p(F.exp(-F.abs(margin)))
    )


def softmax(logits: Column) -> Column:
    """Convert logits to class probabilities."""
    exp_logits = _shifted_exponentials(logits)
    return F.aggregate(
        exp_logits,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(exp_logits, lambda x: x / total),
    )


def cross_entropy(logits: Column, label: Column) -> Column:
    """Compute softmax cross-entropy, which stays finite even if the probability underflows."""
    logit_gap = F.array_max(logits) - F.get(logits, label)
    return logit_gap + F.log(array_sum(_shifted_exponentials(logits)))


def _shifted_exponentials(logits: Column) -> Column:
    return F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))
