"""Reading label-service answers.

An answer is JSON text of the form ``{"labels": ["HIGH"]}``. Only the first
element counts, and only when it is exactly one of the allowed labels;
everything else (null, malformed or truncated JSON, error text, an empty
list, a ``label`` key, lower-case or unknown labels) reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import LEVELS

# The answer is read as one member of an object with a known last member, which is only
# reached if the answer is a whole JSON object with nothing after it.
_WRAPPED = T.StructType([
    T.StructField("answer", T.StructType([T.StructField("labels", T.ArrayType(T.StringType()))])),
    T.StructField("end", T.IntegerType()),
])


def first_label(response: Column, allowed: tuple[str, ...] = LEVELS) -> Column:
    """First label of a JSON answer, or null when it is missing or not allowed."""
    wrapped = F.concat(F.lit('{"answer":'), response, F.lit(',"end":1}'))
    parsed = F.from_json(wrapped, _WRAPPED, {"allowSingleQuotes": "false"})
    label = F.get(parsed["answer"]["labels"], 0)
    whole = (parsed["end"] == 1) & (F.size(F.json_object_keys(wrapped)) == 2)
    return F.when(whole & label.isin(*allowed), label)


def label_answer(label: str) -> str:
    """The JSON answer a classifier gives for ``label``."""
    return '{"labels":["%s"]}' % label
