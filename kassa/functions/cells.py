"""Typing of raw sales cells.

Raw exports hold every cell as text.  These expressions give each cell its
declared type strictly and without raising: text that does not have the
declared form becomes null, so that the cleaning rules can decide what to
drop.  All of them are built-in Spark expressions and run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, or one of the
# three special values, with surrounding white space.  ``\z`` anchors at the
# very end of the text (``$`` would also accept a trailing line break).
_PRICE_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Inf|-Inf)\s*\z"
# An optional sign and ASCII digits, nothing else.
_INT_TEXT = r"^[+-]?[0-9]+\z"
# Exactly four digits, hyphen, two digits, hyphen, two digits.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def present(c: Column) -> Column:
    """The cell, or null when it is null or the empty string."""
    return F.when(c != F.lit(""), c)


def to_price(c: Column) -> Column:
    """Decimal text to double; ``NaN``, ``Inf`` and ``-Inf`` keep their meaning.

    The regular expression admits exactly the allowed forms; Spark's cast
    then does the conversion (it trims the white space and reads the three
    special values).  One regex test per cell keeps the expression cheap
    where the optimizer repeats it inside the pushed-down filter.
    """
    return F.when(c.rlike(_PRICE_TEXT), c.try_cast("double"))


def to_quantity(c: Column) -> Column:
    """Signed integer text within 32-bit range to int; anything else is null."""
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def to_sale_date(c: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else null.

    The regular expression fixes the shape; the cast rejects impossible
    days such as ``2024-02-30``.
    """
    return F.when(c.rlike(_DATE_TEXT), c.try_cast("date"))


def typed_sales(raw, parse_dates: bool = False):
    """Type the seven raw sales columns.

    Text columns are kept exactly as written (only ``""`` becomes null);
    ``price`` and ``quantity`` get their declared types.  The date stays text
    unless ``parse_dates`` is set.
    """
    date = present(F.col("transaction_date"))
    return raw.select(
        present(F.col("transaction_id")).alias("transaction_id"),
        present(F.col("customer_id")).alias("customer_id"),
        present(F.col("product")).alias("product"),
        present(F.col("category")).alias("category"),
        to_price(F.col("price")).alias("price"),
        to_quantity(F.col("quantity")).alias("quantity"),
        (to_sale_date(date) if parse_dates else date).alias("transaction_date"),
    )
