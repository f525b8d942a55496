"""Typed fields of JSON tick documents.

A dump line is one JSON object.  Object ids come as ``{"$oid": "..."}`` or as
plain strings, dates as text or ``{"$date": v}``, prices as numbers or quoted
numbers.  ``from_json`` reads each field as text first (an object field keeps
its JSON text), and the helpers below unwrap and type them, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

# Fields read as raw text; objects keep their JSON text.
RAW_DOC_SCHEMA = (
    "_id string, company_symbol string, company_name string, price string, "
    f"tx_time string, {CORRUPT} string"
)

_OID_SCHEMA = "`$oid` string"
_DATE_SCHEMA = "`$date` string"


def _is_object(raw: Column) -> Column:
    return F.ltrim(raw).startswith("{")


def unwrap_object_id(raw: Column) -> Column:
    """``$oid`` text of an object id, or the plain string itself."""
    return F.when(_is_object(raw), F.from_json(raw, _OID_SCHEMA)["$oid"]).otherwise(raw)


def unwrap_date(raw: Column) -> Column:
    """``v`` of ``{"$date": v}`` as text, or the text itself."""
    return F.when(_is_object(raw), F.from_json(raw, _DATE_SCHEMA)["$date"]).otherwise(raw)


def number_or_null(raw: Column) -> Column:
    """A JSON number or a quoted number as double; any other value gives null."""
    text = F.trim(raw)
    numeric = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(numeric, text.try_cast("double"))


# The JSON reader accepts single quotes and NaN unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(doc: Column) -> Column:
    """Struct of the raw document fields plus the corrupt-record marker."""
    return F.from_json(doc, RAW_DOC_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **STRICT})


def is_one_object(doc: Column) -> Column:
    """Whether a line is one valid JSON object and nothing else.

    The JSON reader stops after the first complete value.  The line is therefore
    read as a field of a larger object and as an element of a list, whose last parts
    must still be found.  Text after the document can pass as more fields or as more
    elements, but never as both."""
    field = F.from_json(F.concat(F.lit('{"line":'), doc, F.lit(',"end of line":1}')), "line string, `end of line` int", STRICT)
    element = F.from_json(F.concat(F.lit("["), doc, F.lit(',"end of line"]')), "array<string>", STRICT)
    whole = (field["end of line"] == 1) & (F.size(element) == 2) & (element[1] == "end of line")
    return F.coalesce(doc.rlike(r"\A\s*\{") & whole, F.lit(False))


def is_malformed(doc: Column, parsed: Column) -> Column:
    """Blank lines, invalid JSON and JSON that is not one object."""
    return ~is_one_object(doc) | parsed.isNull() | parsed[CORRUPT].isNotNull()
