"""Reading fields out of free-form model replies without a Python UDF.

A reply may wrap its JSON object in a code fence or prose, or put it in a
one-element array. The object is the text from the first ``{`` through the
last ``}``. It is parsed strictly: two objects, a truncated object or any
other invalid JSON gives no object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reply_object(raw_text: Column | str) -> Column:
    """The reply's JSON object as a VARIANT, or NULL when there is none."""
    t = F.col(raw_text) if isinstance(raw_text, str) else raw_text
    start = F.instr(t, "{")
    # Position of the last '}' is found on the reversed text.
    last = F.length(t) - F.instr(F.reverse(t), "}") + 1
    has_span = (start > 0) & (F.instr(t, "}") > 0) & (last >= start)
    span = F.substring(t, start, last - start + 1)
    # Wrapping in [ ] rejects trailing text that a bare parse would ignore.
    wrapped = F.try_parse_json(F.concat(F.lit("["), span, F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    is_object = F.schema_of_variant(first).startswith("OBJECT")
    return F.when(has_span & single & is_object, first)


def string_field(obj: Column, key: str) -> Column:
    """The field's value when it is a JSON string, else NULL."""
    value = F.try_variant_get(obj, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(obj, f"$.{key}", "string"))
