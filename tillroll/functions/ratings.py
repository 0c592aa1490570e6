"""The product rating object: parsing its text and writing it back as JSON.

Ratings arrive as text such as ``{'rate': 3.9, 'count': 120}`` (Python-style
single quotes) or as JSON. Both quote styles are read as a JSON object: the
two fields are read as text (a repeated key keeps its last value) and then
typed on their own, and the text counts as an object when its keys can be
listed. Keys are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numbers import to_double_number, whole_from_number_text


def parse_rating(text: Column) -> Column:
    """Parse rating text into ``struct<rate double, count bigint, valid boolean>``.

    * A number, or a string holding a number, gives that number; ``count``
      must be whole, else null. A missing key, a null value or a value of
      another kind gives null.
    * Null or empty text gives null fields and ``valid`` true.
    * Text that is not one such object (junk, also after an object, or a bare ``None``) gives null fields
      and ``valid`` false.
    """
    options = {"allowSingleQuotes": "true"}
    fields = F.from_json(text, "rate string, count string", options)
    # In one array with another value, before or after it, the text has to be a single value.
    # Text that ends the array itself can pass as the first of two values, but not as the second.
    arrays = [F.concat(F.lit("["), text, F.lit(',"end"]')), F.concat(F.lit('["start",'), text, F.lit("]"))]
    first, second = (F.coalesce(F.size(F.from_json(array, "array<string>", options)) == 2, F.lit(False)) for array in arrays)
    is_object = F.json_object_keys(text).isNotNull() & first & second
    empty = text.isNull() | (text == F.lit(""))
    rate = to_double_number(fields.getField("rate"))
    count = whole_from_number_text(fields.getField("count"))
    return F.struct(
        F.when(~empty & is_object, rate).cast("double").alias("rate"),
        F.when(~empty & is_object, count).cast("bigint").alias("count"),
        (empty | is_object).alias("valid"),
    )


def rating_to_json(rating: Column) -> Column:
    """Write a ``struct<rate, count>`` as a JSON object; null parts become JSON null.

    A null struct gives null text, so that a CSV cell stays empty.
    """
    return F.when(
        rating.isNotNull(),
        F.to_json(
            F.struct(rating.getField("rate").alias("rate"), rating.getField("count").alias("count")),
            {"ignoreNullFields": "false"},
        ),
    )
