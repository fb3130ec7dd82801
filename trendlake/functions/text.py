"""Text expressions: sanitising, tag and term extraction, CSV rendering, key decoding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def as_col(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sanitize_text(col) -> Column:
    """Stringify and delete every newline and double quote.

    Carriage returns, backslashes, spaces and case survive, exactly as the raw CSV
    writer leaves them.
    """
    return F.translate(as_col(col).cast("string"), '\n"', "")


def join_tags(tags) -> Column:
    """Pipe-join a tag array; a missing array is '[none]', an empty one ''."""
    return F.coalesce(F.array_join(as_col(tags), "|"), F.lit("[none]"))


def tag_list(tags_text) -> Column:
    """Normalised tags of a pipe-joined tag text.

    Parts are trimmed of white space and lower-cased; empty parts and the
    '[none]' marker are dropped. Duplicates are kept; callers deduplicate.
    """
    parts = F.split(as_col(tags_text), r"\|")
    cleaned = F.transform(parts, lambda p: F.lower(F.regexp_replace(p, r"^\s+|\s+$", "")))
    return F.filter(cleaned, lambda t: (t != "") & (t != "[none]"))


def title_terms(title) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits, two characters or longer."""
    runs = F.regexp_extract_all(as_col(title), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    lowered = F.transform(runs, lambda t: F.lower(t))
    return F.filter(lowered, lambda t: F.char_length(t) >= 2)


def normalize_title(col) -> Column:
    """Trim outer white space, collapse inner runs to one space, then lower-case.

    White space is Unicode's: no-break and wide spaces count as well.
    """
    space = r"[\s\x0B\x{85}\p{Z}]+"
    trimmed = F.regexp_replace(as_col(col), rf"^{space}|{space}\z", "")
    return F.lower(F.regexp_replace(trimmed, space, " "))


def csv_line(*cols) -> Column:
    """Render values as one raw CSV line: every field in double quotes, comma-separated.

    Values must already be sanitised (no newline or double quote), so nothing is
    escaped.
    """
    quoted = [F.concat(F.lit('"'), F.coalesce(as_col(c), F.lit("")), F.lit('"')) for c in cols]
    return F.concat_ws(",", *quoted)


# Percent-escapes forming valid UTF-8 byte sequences (RFC 3629): one ASCII byte,
# or a lead byte followed by the continuation bytes its range allows.
_HEX = "[0-9A-Fa-f]"
_CONT = f"%[89ABab]{_HEX}"
_VALID_UTF8_ESCAPES = "|".join([
    f"%[0-7]{_HEX}",
    f"%[Cc][2-9A-Fa-f]{_CONT}",
    f"%[Dd]{_HEX}{_CONT}",
    f"%[Ee]0%[ABab]{_HEX}{_CONT}",
    f"%[Ee][1-9A-Ca-c]{_CONT}{_CONT}",
    f"%[Ee][Dd]%[89]{_HEX}{_CONT}",
    f"%[Ee][EeFf]{_CONT}{_CONT}",
    f"%[Ff]0%[9ABab]{_HEX}{_CONT}{_CONT}",
    f"%[Ff][1-3]{_CONT}{_CONT}{_CONT}",
    f"%[Ff]4%8{_HEX}{_CONT}{_CONT}",
])


def form_decode(col) -> Column:
    """Form-decode an object key: '+' is a space and %XX a byte, read as UTF-8.

    A key with a '%' that does not start a valid escape, or whose bytes are not
    valid UTF-8, is returned unchanged.
    """
    raw = as_col(col)
    leftover = F.regexp_replace(raw, f"(?:{_VALID_UTF8_ESCAPES})+", "")
    decodable = ~leftover.contains("%")
    return F.when(decodable, F.coalesce(F.try_url_decode(raw), raw)).otherwise(raw)
