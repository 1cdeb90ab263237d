"""Predicates over rating rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.settings import RELEVANCE_THRESHOLD


def rating_is_nan(rating: str = "rating") -> Column:
    """True for a NaN rating, false for a number, null for a null rating."""
    return F.isnan(F.col(rating))


def is_usable(user: str = "userId", item: str = "movieId", rating: str = "rating") -> Column:
    """A row the factor model can learn from: both ids and a real rating.

    Timestamps play no part; out-of-range and off-grid ratings stay usable.
    """
    return (
        F.col(user).isNotNull()
        & F.col(item).isNotNull()
        & F.col(rating).isNotNull()
        & ~F.isnan(F.col(rating))
    )


def is_relevant(
    user: str = "userId",
    item: str = "movieId",
    rating: str = "rating",
    threshold: float = RELEVANCE_THRESHOLD,
) -> Column:
    """A rating that marks its movie as relevant ground truth for its user.

    Spark orders NaN above every number, so a NaN rating passes the threshold;
    the explicit ``isnan`` keeps that visible.  Null ids never qualify.
    """
    return (
        F.col(user).isNotNull()
        & F.col(item).isNotNull()
        & ((F.col(rating) >= F.lit(threshold)) | F.isnan(F.col(rating)))
    )
