"""JSON document access through Spark's VARIANT type.

A body is parsed once into a binary variant; fields are then read by path without
re-scanning the text. Variants keep what a struct schema loses: a key present
with a JSON null (a variant null) differs from an absent key (SQL NULL), and the
JSON type of a value can be tested.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, functions as F

from trendlake.functions.text import as_col


# The second element of the array a document is wrapped in for the whole-text check:
# a string of two control characters, written escaped, that no document ends with
# by accident.
_END_MARK_TEXT = '"\\u0000\\u0001"'
_END_MARK_VALUE = "\u0000\u0001"


def parse_document(col) -> Column:
    """Parse JSON text into a variant; invalid or cut-off text gives NULL.

    The parser stops after the first complete value, so text that goes on after
    it (a second document written behind the first, stray characters) would pass.
    The text is therefore also read as the first element of ``[text, mark]``: only
    when the element after it is the mark did the document end where the text ends.
    """
    text = as_col(col)
    wrapped = F.concat(F.lit("["), text, F.lit("," + _END_MARK_TEXT + "]"))
    whole = F.get_json_object(wrapped, "$[1]") == F.lit(_END_MARK_VALUE)
    return F.when(whole, F.try_parse_json(text))


def _indent(body: str | None) -> str | None:
    try:
        value = json.loads(body or "")
        text = json.dumps(value, indent=2, ensure_ascii=False)
        text.encode()
        return text
    except UnicodeEncodeError:  # half a character, written as an escape
        return json.dumps(value, indent=2)
    except (ValueError, RecursionError):
        return body


def indented(col) -> Column:
    """JSON text laid out with two spaces a level; text that is not valid JSON stays as it is.

    Spark's own pretty printing keeps variants on one line, so this runs in Python. It is
    meant for the few category documents, not for chart pages.
    """
    return F.udf(_indent, "string", useArrow=False)(as_col(col))


def _cut_items(body: str, ids: list[str]) -> str:
    """The document without those elements of its ``items`` array whose id is in ``ids``.

    Everything else stays as it is written. Values are only skipped over, to find where they end.
    """
    space, value_at = re.compile(r"[ \t\n\r]*"), json.JSONDecoder(strict=False).raw_decode

    def skip(at: int) -> int:
        return space.match(body, at).end()

    written, copied, at = [], 0, skip(0) + 1
    while body[at := skip(at)] != "}":
        key, at = value_at(body, skip(at + (body[at] == ",")))
        at = skip(skip(at) + 1)
        if key != "items" or body[at] != "[":
            _, at = value_at(body, at)
            continue
        written.append(body[copied:at + 1])
        kept, at = [], at + 1
        while body[at := skip(at)] != "]":
            start = skip(at + (body[at] == ","))
            item, at = value_at(body, start)
            if not (isinstance(item, dict) and isinstance(item.get("id"), str) and item["id"] in ids):
                kept.append(body[start:at])
        written.append(",".join(kept))
        copied, at = at, at + 1
    return "".join(written) + body[copied:]


def without_items(body, ids) -> Column:
    """A JSON document without the items of the given ids (an array column), otherwise as written.

    Spark's JSON functions write documents anew, so this runs in Python. It is meant for the few
    documents that hold such items.
    """
    return F.udf(_cut_items, "string", useArrow=False)(as_col(body), as_col(ids))


def json_type(v) -> Column:
    """Upper-case JSON type name of a variant ('OBJECT<...>', 'STRING', 'VOID' for null)."""
    return F.schema_of_variant(as_col(v))


def is_object(v) -> Column:
    """True for a JSON object. Casting to a struct succeeds only for objects, and unlike
    ``schema_of_variant`` it does not walk the whole nested value."""
    return F.try_variant_get(as_col(v), "$", "struct<_probe:variant>").isNotNull()


def is_string(v) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def field(v, path: str) -> Column:
    """The variant at a path, SQL NULL when the path does not exist."""
    return F.variant_get(as_col(v), path, "variant")


def has_key(v, path: str) -> Column:
    """True when the key at ``path`` exists, whatever its value (JSON null included)."""
    return F.variant_get(as_col(v), path, "variant").isNotNull()


def text_at(v, path: str) -> Column:
    """Value at a path as text: strings as they are, other values as their JSON text.

    Absent keys and JSON nulls give NULL.
    """
    return F.try_variant_get(as_col(v), path, "string")


def string_at(v, path: str) -> Column:
    """Value at a path only when it is a JSON string, else NULL."""
    node = field(v, path)
    return F.when(is_string(node), F.try_variant_get(node, "$", "string"))


def array_at(v, path: str) -> Column:
    """Value at a path as an array of variants, NULL when it is not an array."""
    return F.try_variant_get(as_col(v), path, "array<variant>")


def typed_at(v, path: str, type_name: str) -> Column:
    return F.try_variant_get(as_col(v), path, type_name)
