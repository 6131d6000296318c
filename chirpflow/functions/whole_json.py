"""Checks that a text is one JSON object and nothing else.

Spark's JSON readers stop at the end of the first value and ignore the rest.
Here the text becomes the first item of a list whose second item is the text's
own hash.  The hash is read back only if the text ended where its object did:
text behind the object, or brackets that close the list early, hide it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: str | Column) -> Column:
    """Whether the whole text is one JSON object; false for null.  Keys may repeat."""
    text = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(text).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", _STRICT)
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1)) == mark)
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & whole, F.lit(False))
