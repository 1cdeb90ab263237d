"""Decoding request payloads into user ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.schemas import REQUEST_BODY_SCHEMA

# JSON white space, trimmed before checking that a payload is one object.
_JSON_SPACE = " \t\r\n"

# A flat object with at most a few fields beside the id, which is what producers
# send.  It is decoded with one regular expression.  Everything else goes through
# the JSON reader, which costs several times more per record.
_GAP = r"[ \t\r\n]*+"
_STRING = r"""(?:"[^"\\\x00-\x1f]*+"|'[^'\\\x00-\x1f]*+')"""
_SIMPLE = rf"(?:{_STRING}|true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
_ID_NAME = """(?:"userId"|'userId')"""
_OTHER_FIELD = f"(?!{_ID_NAME}){_STRING}{_GAP}:{_GAP}{_SIMPLE}{_GAP}"
_FLAT_REQUEST = (
    rf"\A{_GAP}\{{{_GAP}(?:{_OTHER_FIELD},{_GAP}){{0,8}}+"
    rf"{_ID_NAME}{_GAP}:{_GAP}(-?(?:0|[1-9][0-9]{{0,9}}+)){_GAP}(?:,{_GAP}{_OTHER_FIELD}){{0,8}}+\}}{_GAP}\z"
)
_STRICT = {"allowNonNumericNumbers": "false"}


def request_payload(value: str | Column = "value") -> Column:
    """The message value as text; invalid UTF-8 bytes become U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def decoded_user_id(value: str | Column = "value") -> Column:
    """The requested ``userId`` (int), or null when the payload is not a request.

    A request is one JSON object (single quotes allowed) whose field named
    exactly ``userId`` holds an integer literal in 32-bit range.  Strings,
    decimals, exponents, JSON null, arrays, nested ids, truncated or
    non-JSON text (``NaN`` included) and out-of-range integers all give null,
    as do null and empty values.  Spark's JSON reader applies those rules itself, but stops
    after the first object.  So the text must also be the only element of an
    array, and the value of a field with another field after it.
    """
    payload = request_payload(value)
    trimmed = F.trim(payload, F.lit(_JSON_SPACE))
    elements = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", _STRICT)
    wrapped = F.from_json(F.concat(F.lit('{"p":'), payload, F.lit(',"end":1}')), "p string, end int", _STRICT)
    one_object = trimmed.startswith("{") & trimmed.endswith("}") & (F.size(elements) == 1) & wrapped["end"].isNotNull()
    parsed = F.from_json(payload, REQUEST_BODY_SCHEMA, _STRICT).getField("userId")
    # Without a match the capture is empty, which is no integer.
    return F.coalesce(F.regexp_extract(payload, _FLAT_REQUEST, 1).try_cast("int"), F.when(one_object, parsed))
