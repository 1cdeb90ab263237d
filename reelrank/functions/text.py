"""Catalog text: titles, genre lists and user tags."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The genre field's marker for a movie without genres.
NO_GENRES = "(no genres listed)"

# A title ending in a four-digit year in parentheses, after trailing white space.
_TITLE_WITH_YEAR = r"^([\s\S]*?)\s*\((\d{4})\)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def title_year(title: str | Column = "title") -> Column:
    """Release year from a trailing ``(YYYY)``; null otherwise or for a null title."""
    t = _col(title)
    return F.when(t.rlike(_TITLE_WITH_YEAR), F.regexp_extract(t, _TITLE_WITH_YEAR, 2).cast("int"))


def title_name(title: str | Column = "title") -> Column:
    """The title without its trailing year group, surrounding white space removed.

    Earlier parentheses (alternate titles) and a running-series year such as
    ``(2019– )`` stay in the name.
    """
    t = _col(title)
    return F.when(
        t.rlike(_TITLE_WITH_YEAR), _strip_space(F.regexp_extract(t, _TITLE_WITH_YEAR, 1))
    ).otherwise(_strip_space(t))


def title_has_year(title: str | Column = "title") -> Column:
    return _col(title).rlike(_TITLE_WITH_YEAR)


def genre_list(genres: str | Column = "genres") -> Column:
    """Distinct, trimmed, non-empty genre names of a pipe-separated field.

    The no-genres marker and a null field give an empty array.
    """
    pieces = F.transform(F.split(F.coalesce(_col(genres), F.lit("")), r"\|"), _strip_space)
    kept = F.filter(pieces, lambda g: (g != F.lit("")) & (g != F.lit(NO_GENRES)))
    return F.array_distinct(kept)


def _normalize_one(tag: str | None) -> str | None:
    if tag is None:
        return None
    folded = " ".join(unicodedata.normalize("NFKC", tag).lower().split())
    return folded or None


@F.pandas_udf(T.StringType())
def _normalize_tags(tags: pd.Series) -> pd.Series:
    return tags.map(_normalize_one, na_action="ignore")


def normalized_tag(tag: str | Column = "tag") -> Column:
    """NFKC-normalised, lower-cased tag with white space trimmed and collapsed.

    Null when the tag is null or nothing is left.  Spark SQL has no Unicode
    normalisation, so this one step runs as an Arrow-batched pandas UDF.
    """
    return _normalize_tags(_col(tag))
