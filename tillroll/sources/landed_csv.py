"""Parsing landed CSV files held as text, one row per file, into checked records.

The landing catalogue stores each file's whole text. Parsing happens on the
executors with built-in functions only:

1. Each file's text is split into physical lines (LF; a CR before it belongs to
   the line end), numbered from 1.
2. A record ends on the first line that does not end inside a quoted field.
   For every line two regular expressions give the state after it when it
   starts outside a quoted field and when it starts inside one; a line then
   keeps the state, flips it, or sets it whatever came before. One window per
   file composes these: the state after a line is the value of the last line
   that set it, flipped once per flipping line since. A file arrives as one
   table cell, so one task holds it anyway.
3. Fields are cut with one regular expression per record: a quoted field
   (doubled quotes inside, any text after the closing quote kept) or an
   unquoted one, in which quotes are ordinary characters. If the pieces do not
   tile the record exactly (a quote that never closes), it is malformed.

CSV rules: comma separators; optional double-quote enclosure, inside which a
doubled quote is one quote and commas and line breaks are literal; the first
record is a header and is skipped; an empty field, quoted or not, is null;
empty lines are records of their own (and never load).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import to_decimal_number, to_whole_number
from tillroll.functions.ratings import parse_rating
from tillroll.functions.times import strict_timestamp_text

PRODUCT_FILE_PREFIX = "products_raw_"
SALES_FILE_PREFIX = "sales_raw_"

# Columns of a product file and of a sales file, in file order.
PRODUCT_FIELDS = ["id", "title", "price", "description", "category", "image", "rating"]
SALES_FIELDS = ["sales_id", "product_id", "qty", "unit_price", "total_amt", "transaction_date", "cust_id"]

# Quoted-field content: anything but a quote, and doubled quotes.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
# One complete field: quoted (text after the closing quote kept), unquoted
# (not starting with a quote; quotes inside are ordinary), or empty.
_DONE_FIELD = rf'(?:"{_QUOTED}"[^,]*+|[^,"][^,]*+|)'
# A line ends inside a quoted field when started at a field start ...
_ENDS_INSIDE_FROM_FIELD_START = rf'^(?:{_DONE_FIELD},)*+"{_QUOTED}$'
# ... and when started inside a quoted field.
_ENDS_INSIDE_FROM_INSIDE = rf'^{_QUOTED}(?:$|"[^,]*+,(?:{_DONE_FIELD},)*+"{_QUOTED}$)'
# One field preceded by its comma, for cutting a record.
_FIELD = rf',("{_QUOTED}"[^,]*+|[^,"][^,]*+|)'
# A quoted field's content and the text after its closing quote.
_QUOTED_PARTS = rf'(?s)^"({_QUOTED})"(.*)$'

FILE_COLUMNS = ["file_id", "file_name", "landed_at"]


def landed_lines(files: DataFrame) -> DataFrame:
    """One row per physical line of each file: ``line_no`` from 1 and ``text``."""
    parts = F.split(F.regexp_replace("content", "^\ufeff", ""), "\n")
    n = F.size(parts)
    # A final line end is optional: drop the empty piece after it.
    lines = F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)).otherwise(parts)
    return files.select(*FILE_COLUMNS, F.posexplode(lines).alias("_pos", "text")).select(
        *FILE_COLUMNS, (F.col("_pos") + 1).cast("bigint").alias("line_no"), "text"
    )


def _unquote(field: Column) -> Column:
    content = F.replace(F.regexp_extract(field, _QUOTED_PARTS, 1), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"'), F.concat(content, F.regexp_extract(field, _QUOTED_PARTS, 2)))
    value = value.otherwise(field)
    return F.when(value != F.lit(""), value)


def landed_records(files: DataFrame) -> DataFrame:
    """One row per CSV record after each file's header (see ``_records``)."""
    return _records(files, F.col("_record") > 0)


def header_records(files: DataFrame) -> DataFrame:
    """Each file's header, read by the same rules as its records."""
    return _records(files, F.col("_record") == 0)


def _records(files: DataFrame, chosen: Column) -> DataFrame:
    """The ``chosen`` CSV records of each file, the header being record 0.

    Columns: ``file_id``, ``file_name``, ``landed_at``, ``line_no`` (first
    physical line of the record; the header is line 1), ``raw_text`` (the
    record without its final line end), ``well_formed`` and ``fields`` (the
    field values, empty as null; empty for an empty line).
    """
    lines = landed_lines(files).select(
        *FILE_COLUMNS, "line_no", "text",
        F.col("text").rlike(_ENDS_INSIDE_FROM_FIELD_START).alias("_in_from_out"),
        F.col("text").rlike(_ENDS_INSIDE_FROM_INSIDE).alias("_in_from_in"),
    )
    in_file = Window.partitionBy("file_id").orderBy("line_no")
    so_far = in_file.rowsBetween(Window.unboundedPreceding, 0)
    flips = F.col("_in_from_out") & ~F.col("_in_from_in")
    sets = F.col("_in_from_out") == F.col("_in_from_in")
    lines = lines.withColumn("_flips", F.sum(flips.cast("int")).over(so_far))
    lines = lines.withColumn(
        "_anchor", F.last(F.when(sets, F.struct(F.col("_flips").alias("n"), F.col("_in_from_out").alias("v"))), True)
        .over(so_far),
    )
    inside = F.coalesce(F.col("_anchor").getField("v"), F.lit(False)) != (
        ((F.col("_flips") - F.coalesce(F.col("_anchor").getField("n"), F.lit(0))) % 2) == 1
    )
    lines = lines.withColumn("_ends", (~inside).cast("int"))
    lines = lines.withColumn(
        "_record", F.coalesce(F.sum("_ends").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    grouped = lines.groupBy("file_id", "_record").agg(
        F.first("file_name").alias("file_name"),
        F.first("landed_at").alias("landed_at"),
        F.min("line_no").alias("line_no"),
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_lines"),
    )
    records = grouped.filter(chosen).select(
        *FILE_COLUMNS,
        "line_no",
        F.regexp_replace(
            F.array_join(F.transform("_lines", lambda ln: ln.getField("text")), "\n"), "\r$", ""
        ).alias("raw_text"),
    )
    prefixed = F.concat(F.lit(","), F.col("raw_text"))
    pieces = F.regexp_extract_all(prefixed, F.lit(_FIELD), 1)
    tiled = F.concat(F.lit(","), F.array_join(pieces, ",")) == prefixed
    empty_line = F.col("raw_text") == F.lit("")
    parsed = F.struct(
        (empty_line | tiled).alias("well_formed"),
        F.when(empty_line, F.array().cast("array<string>")).otherwise(F.transform(pieces, _unquote)).alias("fields"),
    )
    # The split is produced by a generator, once per record: later filters on
    # the fields then read its output instead of repeating the regex.
    return records.select(*FILE_COLUMNS, "line_no", "raw_text", F.inline(F.array(parsed)))


def _shape_reason(n_fields: int) -> Column:
    return (
        F.when(F.col("raw_text") == F.lit(""), F.lit("empty line"))
        .when(~F.col("well_formed"), F.lit("malformed quoting"))
        .when(
            F.size("fields") != n_fields,
            F.concat(F.lit(f"expected {n_fields} fields, found "), F.size("fields").cast("string")),
        )
    )


def _fields(names: list[str]) -> dict[str, Column]:
    return {name: F.get(F.col("fields"), i) for i, name in enumerate(names)}


def product_reason() -> Column:
    """Why a product record cannot load, or null for a good one.

    Good: exactly 7 fields, a whole-number or null id, a decimal or null
    price, and a rating that is null or a valid rating object.
    """
    f = _fields(PRODUCT_FIELDS)
    return (
        _shape_reason(len(PRODUCT_FIELDS))
        .when(f["id"].isNotNull() & to_whole_number(f["id"]).isNull(), F.lit("id is not a whole number"))
        .when(f["price"].isNotNull() & to_decimal_number(f["price"]).isNull(), F.lit("price is not a decimal number"))
        .when(~parse_rating(f["rating"]).getField("valid"), F.lit("rating is not a rating object"))
    )


def sales_reason(strict: bool = True) -> Column:
    """Why a sales record cannot load, or null for a good one.

    Every rule: exactly 7 fields, whole numbers (optional minus sign) or null
    in product id and quantity, decimal numbers or null in the two amounts.
    The load rule (``strict``) also needs a non-null sales id and a sale time
    that is null or 'YYYY-MM-DD HH:MM:SS' naming a real time; a plain copy into
    staging keeps both as unchecked text.
    """
    f = _fields(SALES_FIELDS)
    reason = _shape_reason(len(SALES_FIELDS))
    if strict:
        reason = reason.when(f["sales_id"].isNull(), F.lit("missing sales_id"))
    for name in ("product_id", "qty"):
        reason = reason.when(f[name].isNotNull() & to_whole_number(f[name]).isNull(),
                             F.lit(f"{name} is not a whole number"))
    for name in ("unit_price", "total_amt"):
        reason = reason.when(f[name].isNotNull() & to_decimal_number(f[name]).isNull(),
                             F.lit(f"{name} is not a decimal number"))
    if strict:
        reason = reason.when(
            f["transaction_date"].isNotNull() & strict_timestamp_text(f["transaction_date"]).isNull(),
            F.lit("sale time is not a real 'YYYY-MM-DD HH:MM:SS' time"),
        )
    return reason


def product_records(records: DataFrame) -> DataFrame:
    """Product-file records with typed values and ``reason`` (null for a good record)."""
    f = _fields(PRODUCT_FIELDS)
    rating = parse_rating(f["rating"])
    return records.select(
        *FILE_COLUMNS, "line_no", "raw_text",
        to_whole_number(f["id"]).alias("id"),
        f["title"].alias("title"),
        to_decimal_number(f["price"]).alias("price"),
        f["description"].alias("description"),
        f["category"].alias("category"),
        f["image"].alias("image"),
        f["rating"].alias("rating"),
        rating.getField("rate").alias("rating_rate"),
        rating.getField("count").alias("rating_count"),
        product_reason().alias("reason"),
    )


def sales_records(records: DataFrame, strict: bool = True) -> DataFrame:
    """Sales-file records with typed values and ``reason`` (null for a good record)."""
    f = _fields(SALES_FIELDS)
    return records.select(
        *FILE_COLUMNS, "line_no", "raw_text",
        f["sales_id"].alias("sales_id"),
        to_whole_number(f["product_id"]).alias("product_id"),
        to_whole_number(f["qty"]).alias("qty"),
        to_decimal_number(f["unit_price"]).alias("unit_price"),
        to_decimal_number(f["total_amt"]).alias("total_amt"),
        f["transaction_date"].alias("transaction_date"),
        strict_timestamp_text(f["transaction_date"]).alias("transaction_ts"),
        f["cust_id"].alias("cust_id"),
        sales_reason(strict).alias("reason"),
    )


def record_reasons(records: DataFrame) -> DataFrame:
    """Every product- or sales-file record with its load rule's ``reason`` (null if good).

    One pass over the parsed records, each judged by its own file's rule.
    """
    is_product = F.col("file_name").startswith(PRODUCT_FILE_PREFIX)
    is_sales = F.col("file_name").startswith(SALES_FILE_PREFIX)
    return records.filter(is_product | is_sales).select(
        "file_id", "file_name", "line_no", "raw_text",
        F.when(is_product, product_reason()).otherwise(sales_reason()).alias("reason"),
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Every record of a product or sales file that cannot load, with its reason."""
    return record_reasons(records).filter(F.col("reason").isNotNull())


def reconciliation(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per product or sales file: records after the header, loaded and rejected.

    A file landed again under an old name is a file, and so a row, of its own.
    """
    counts = record_reasons(records).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded"),
        F.count("reason").alias("rejected"),
    )
    names = files.select("file_id", "file_name").filter(
        F.col("file_name").startswith(PRODUCT_FILE_PREFIX) | F.col("file_name").startswith(SALES_FILE_PREFIX)
    )
    return names.join(counts, "file_id", "left").select(
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "loaded", "rejected")],
    )
