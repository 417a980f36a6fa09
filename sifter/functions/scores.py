"""Expressions over class logits: arg max, softmax, cross-entropy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax(logits: str | Column) -> Column:
    """0-based index of the largest logit; the lowest index wins a tie."""
    z = _c(logits)
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def softmax(logits: str | Column) -> Column:
    """Class probabilities, shifted by the largest logit so exp cannot overflow."""
    z = _c(logits)
    m = F.array_max(z)
    e = F.transform(z, lambda x: F.exp(x - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def prob_of(logits: str | Column, k: int = 1) -> Column:
    """Softmax probability of class ``k`` (0-based)."""
    z = _c(logits)
    m = F.array_max(z)
    total = F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))
    return F.exp(F.element_at(z, k + 1) - m) / total


def cross_entropy(logits: str | Column, label: str | Column) -> Column:
    """ln(sum exp z) - z[label], computed with the max shift; label is 0-based."""
    z = _c(logits)
    m = F.array_max(z)
    lse = m + F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    return lse - F.element_at(z, _c(label) + 1)
