"""Text rules as Column expressions: stripping, cleaning, names and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"

# Leading or trailing white space with Unicode-aware classes (tabs and NBSP included),
# plus the four information-separator controls that Python's str.strip also removes.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_text(col: Column) -> Column:
    """Removes leading and trailing white space, tabs included; null stays null."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def drop_replacement_chars(col: Column) -> Column:
    """Removes every U+FFFD, the mark left where bytes could not be decoded."""
    return F.replace(col, F.lit(REPLACEMENT_CHAR), F.lit(""))


def drop_undecodable(raw: Column) -> Column:
    """Raw bytes as text, without the bytes that are not valid UTF-8 and with everything else kept.

    Decoding marks such bytes with U+FFFD, which a text may also hold itself.  So its own marks
    are written in another way first: a private-use character followed by 1, and the private-use
    character itself as that character followed by 0.
    """
    escape = "\ue000"
    escaped = F.replace(F.replace(raw.cast("string"), F.lit(escape), F.lit(escape + "0")), F.lit(REPLACEMENT_CHAR), F.lit(escape + "1"))
    decoded = drop_replacement_chars(F.make_valid_utf8(escaped))
    return F.replace(F.replace(decoded, F.lit(escape + "1"), F.lit(REPLACEMENT_CHAR)), F.lit(escape + "0"), F.lit(escape))


def base_name(path: Column) -> Column:
    """The last path component."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_stem(path: Column) -> Column:
    """The file name without its last extension."""
    return F.regexp_replace(base_name(path), r"\.[^.]*$", "")


def export_label(name: Column) -> Column:
    """The part of a feed export name before its first underscore, e.g. ``20250119``."""
    return F.substring_index(name, "_", 1)


def csv_fields(line: Column) -> Column:
    """Splits one CSV line into its fields.

    Fields are separated by commas outside double quotes; a quoted field loses its
    outer quotes and a doubled quote inside it becomes one quote.  A comma is put in
    front of the line so that every field match starts with a consumed comma and
    empty fields are never skipped.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'), 1)

    def unquote(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(raw, unquote)


def csv_line(fields: Column) -> Column:
    """Joins an array of texts into one CSV line that ``csv_fields`` splits again; null is an empty field."""
    quoted = F.transform(fields, lambda f: F.concat(F.lit('"'), F.replace(F.coalesce(f, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"')))
    return F.array_join(quoted, ",")
