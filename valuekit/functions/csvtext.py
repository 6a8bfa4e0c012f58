"""Splitting CSV text lines into fields with built-in regular-expression functions.

A field is either double-quoted (commas allowed inside, a doubled quote standing for one quote) or
runs to the next comma; text after a closing quote belongs to the field. Nothing is trimmed. An empty unquoted field is null; ``""`` is empty text.
The quantifiers are possessive so that long fields, such as lot outlines with hundreds of vertices,
match in linear time without deep regex recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuekit.functions.scalar import col_of

# Each field is matched together with the comma before it; the line gets a leading comma, so no
# match is ever empty and empty fields are never skipped.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
# The text between the quotes, then whatever follows the closing quote.
QUOTED_PATTERN = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'


def raw_fields(line: Column | str) -> Column:
    """The fields of a CSV line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), col_of(line)), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """A field's value: quotes removed and doubled quotes made single; empty unquoted text is null."""
    quoted = field.startswith('"') & field.rlike(QUOTED_PATTERN)
    inner = F.replace(F.regexp_extract(field, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
    value = F.concat(inner, F.regexp_extract(field, QUOTED_PATTERN, 2))
    return F.when(quoted, value).when(field == "", F.lit(None).cast("string")).otherwise(field)


def split_fields(line: Column | str) -> Column:
    """Array of field values of a CSV line (see :func:`unquote`)."""
    return F.transform(raw_fields(line), unquote)
