"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside the JVM
and whole-stage code generation; the one exception is Unicode NFKC
normalisation of tags, which Spark SQL lacks and which runs as an
Arrow-batched pandas UDF.
"""

from reelrank.functions.ratings import is_relevant, is_usable, rating_is_nan
from reelrank.functions.requests import decoded_user_id, request_payload
from reelrank.functions.text import genre_list, normalized_tag, title_name, title_year

__all__ = [
    "decoded_user_id",
    "genre_list",
    "is_relevant",
    "is_usable",
    "normalized_tag",
    "rating_is_nan",
    "request_payload",
    "title_name",
    "title_year",
]
