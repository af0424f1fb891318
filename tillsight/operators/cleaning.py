"""Cleaning raw sales exports into typed purchase lines.

The rules run in a fixed order, and each line is tagged with the first rule
that stops it:

1. ``reversal``: the invoice starts with upper-case ``C`` (return) or ``A``
   (ledger adjustment). Lower-case ``c`` and null invoices stay.
2. ``no_customer``: the buyer id is null, blank or a missing-value token.
3. ``bad_customer_id``: the id is not a number. This is an error.
4. ``bad_number``: quantity or price is neither missing nor a number. An error.
5. ``not_positive``: quantity or price is missing, zero or negative.
6. ``bad_date``: the invoice time is in neither export layout. An error.

Lines that pass every rule are ``kept``. Errors fail the whole job unless the
caller asks for the tags instead (validation reports and the streaming
quarantine do). One CASE expression assigns the tag, so the optimizer cannot
reorder the checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import parse_invoice_timestamp
from tillsight.functions.numbers import (
    QUANTITY_TYPE,
    REVENUE_TYPE,
    is_missing_token,
    parse_decimal,
    truncated_integer_text,
)

REQUIRED_COLUMNS = ("invoice", "customer_id", "invoicedate", "quantity", "price")
# Old header spellings and the canonical names they stand for.
HEADER_ALIASES = {"invoiceno": "invoice", "customerid": "customer_id", "unitprice": "price"}

REVERSAL = "reversal"
NO_CUSTOMER = "no_customer"
BAD_CUSTOMER_ID = "bad_customer_id"
BAD_NUMBER = "bad_number"
NOT_POSITIVE = "not_positive"
BAD_DATE = "bad_date"
KEPT = "kept"
ERROR_TAGS = (BAD_CUSTOMER_ID, BAD_NUMBER, BAD_DATE)

CLEAN_COLUMNS = ("customer_id", "invoice", "invoice_date", "quantity", "price", "revenue")


class CleaningError(RuntimeError):
    """Raised when cleaning leaves no line at all."""


def normalize_header(name: str) -> str:
    """Trim, lower-case, turn each blank into ``_``, then map old spellings."""
    key = name.strip().lower().replace(" ", "_")
    return HEADER_ALIASES.get(key, key)


def normalize_header_column(name: Column) -> Column:
    """:func:`normalize_header` as a column expression, for headers read as data."""
    key = F.replace(F.lower(F.trim(name)), F.lit(" "), F.lit("_"))
    mapped = None
    for old, new in HEADER_ALIASES.items():
        mapped = (F.when if mapped is None else mapped.when)(key == F.lit(old), F.lit(new))
    return mapped.otherwise(key)


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_header`."""
    return raw.toDF(*[normalize_header(c) for c in raw.columns])


def missing_required(columns) -> list[str]:
    present = set(columns)
    return [c for c in REQUIRED_COLUMNS if c not in present]


def _is_reversal(invoice: Column) -> Column:
    return F.coalesce(invoice.startswith("C") | invoice.startswith("A"), F.lit(False))


def _number_or_missing(text: Column) -> tuple[Column, Column]:
    """(value, is_bad): missing tokens give a null value and are not bad."""
    missing = is_missing_token(text)
    value = F.when(~missing, parse_decimal(text, QUANTITY_TYPE))
    return value, (~missing) & value.isNull()


def tag_lines(raw: DataFrame, date_column: str = "invoicedate", fail_on_error: bool = False) -> DataFrame:
    """Add the parsed fields and ``clean_tag``, the first rule that stops the line.

    ``raw`` has normalised column names, with all five required columns as text.
    Adds ``_customer_id``, ``_quantity``, ``_price`` and ``_invoice_date``. With
    ``fail_on_error`` an error tag raises instead, inside the same expression,
    so a filter on the tag evaluates the rules once per line.
    """
    customer = truncated_integer_text(F.col("customer_id"))
    quantity, quantity_bad = _number_or_missing(F.col("quantity"))
    price, price_bad = _number_or_missing(F.col("price"))
    when_ts = parse_invoice_timestamp(F.col(date_column))
    tagged = raw.select(
        "*",
        customer.alias("_customer_id"),
        quantity.alias("_quantity"),
        price.alias("_price"),
        when_ts.alias("_invoice_date"),
        quantity_bad.alias("_quantity_bad"),
        price_bad.alias("_price_bad"),
    )
    def error(name: str) -> Column:
        if fail_on_error:
            return F.raise_error(F.lit(f"cannot clean sales line: {name}"))
        return F.lit(name)

    tag = (
        F.when(_is_reversal(F.col("invoice")), F.lit(REVERSAL))
        .when(is_missing_token(F.col("customer_id")), F.lit(NO_CUSTOMER))
        .when(F.col("_customer_id").isNull(), error(BAD_CUSTOMER_ID))
        .when(F.col("_quantity_bad") | F.col("_price_bad"), error(BAD_NUMBER))
        .when(~F.coalesce((F.col("_quantity") > 0) & (F.col("_price") > 0), F.lit(False)), F.lit(NOT_POSITIVE))
        .when(F.col("_invoice_date").isNull(), error(BAD_DATE))
        .otherwise(F.lit(KEPT))
    )
    return tagged.withColumn("clean_tag", tag).drop("_quantity_bad", "_price_bad")


def purchase_fields() -> dict[str, Column]:
    """The typed fields of a purchase line, from the columns of a tagged table."""
    return {
        "customer_id": F.col("_customer_id"),
        "invoice": F.col("invoice").cast("string"),
        "invoice_date": F.col("_invoice_date"),
        "quantity": F.col("_quantity"),
        "price": F.col("_price"),
        "revenue": (F.col("_quantity") * F.col("_price")).cast(REVENUE_TYPE),
    }


def kept_lines(tagged: DataFrame, passthrough=()) -> DataFrame:
    """The kept lines of a tagged table as typed purchase lines.

    Each line becomes an array of zero or one typed rows, which is exploded.
    A plain filter on the tag would be copied below the parsing step by the
    optimizer and run every rule a second time; a generated column cannot be,
    so each line is parsed and checked exactly once.
    """
    row = F.struct(*[c.alias(name) for name, c in purchase_fields().items()], *[F.col(c) for c in passthrough])
    one = F.when(F.col("clean_tag") == KEPT, F.array(row))
    return tagged.select(F.explode_outer(one).alias("_line")).filter(F.col("_line").isNotNull()).select("_line.*")


def clean_transactions(raw: DataFrame, passthrough=None, fail_on_error: bool = True,
                       require_rows: bool = True) -> DataFrame:
    """Clean a raw export (any header spelling) into typed purchase lines.

    Columns other than the required five pass through unchanged when listed in
    ``passthrough`` (default: all of them). Raises :class:`CleaningError` when a
    required column is missing or, with ``require_rows``, when no line survives;
    a bad id, number or date fails the job when it runs.
    """
    raw = normalize_columns(raw)
    missing = missing_required(raw.columns)
    if missing:
        raise CleaningError(f"missing required columns: {', '.join(missing)}")
    if passthrough is None:
        passthrough = [c for c in raw.columns if c not in REQUIRED_COLUMNS and c not in CLEAN_COLUMNS]
    clean = kept_lines(tag_lines(raw, fail_on_error=fail_on_error), passthrough=list(passthrough))
    if require_rows and clean.isEmpty():
        raise CleaningError("no sales line survives cleaning")
    return clean


def retail_as_export(retail_lines: DataFrame) -> DataFrame:
    """The retail landing table under the export's canonical names."""
    return retail_lines.withColumnRenamed("invoice_date", "invoicedate")


RETAIL_PASSTHROUGH = ("stock_code", "description", "country", "extract_date")


def clean_retail_lines(retail_lines: DataFrame, fail_on_error: bool = True,
                       require_rows: bool = True, passthrough=RETAIL_PASSTHROUGH) -> DataFrame:
    """Typed purchase lines from the retail landing table.

    Output: customer_id, invoice, invoice_date, quantity, price, revenue, then
    the ``passthrough`` columns (by default stock_code, description, country,
    extract_date).
    """
    return clean_transactions(retail_as_export(retail_lines), passthrough=list(passthrough),
                              fail_on_error=fail_on_error, require_rows=require_rows)


def cleaning_audit(retail_lines: DataFrame) -> DataFrame:
    """Lines removed by each rule in order, then the lines and revenue kept.

    One row per rule: ``reversal``, ``no_customer``, ``not_positive`` and
    ``kept``, plus any error tag that occurs. ``revenue`` is the kept lines'
    summed quantity × price, null for the others. Lines add up to the input.
    """
    tagged = tag_lines(retail_as_export(retail_lines))
    counted = tagged.groupBy("clean_tag").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("clean_tag") == KEPT, F.col("_quantity") * F.col("_price"))).alias("revenue"),
    )
    spark = retail_lines.sparkSession
    always = spark.createDataFrame([(REVERSAL,), (NO_CUSTOMER,), (NOT_POSITIVE,), (KEPT,)], "rule string")
    return (
        always.join(counted.withColumnRenamed("clean_tag", "rule"), "rule", "full_outer")
        .select(
            "rule",
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.when(F.col("rule") == KEPT, F.coalesce(F.col("revenue"), F.lit(0)).cast("double")).alias("revenue"),
        )
    )


def union_extracts(*extracts: DataFrame) -> DataFrame:
    """Append raw extracts by normalised column name, keeping every row.

    Headers spelled differently (``InvoiceNo`` against ``Invoice``, stray case
    and blanks) line up after :func:`normalize_header`; a column missing from an
    extract is null in its rows. Values are not changed.
    """
    normalised = [normalize_columns(e) for e in extracts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), normalised)
