"""Column expressions that clean and parse the shop's text exports.

Every function here returns a JVM-side ``Column`` built from
``pyspark.sql.functions``, so the expressions stay inside whole-stage code
generation and behave the same whether ANSI mode is on or off: text that does
not parse becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every text value.
SURROUNDING_WHITESPACE = " \t\n\r\f\u000b"

# Shapes accepted by the parsers below (Java regular expressions).
DIGITS_ONLY = r"^[0-9]+$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
FINITE_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# The two timestamp layouts of the exports: the shop's own day-first layout
# with a dot between hour and minute, and ISO with seconds.
DAY_FIRST_PATTERN = "dd-MM-yyyy HH.mm"
DAY_FIRST_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}\.[0-9]{2}$"
ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Characters stripped from rupee prices before reading the number.
CURRENCY_NOISE = "[₹,]"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding white space; a value that is then empty becomes null."""
    trimmed = F.btrim(as_column(c).cast("string"), F.lit(SURROUNDING_WHITESPACE))
    return F.when(trimmed != F.lit(""), trimmed)


def parse_digits_bigint(c: Column | str) -> Column:
    """Text of digits only, within bigint range, as a bigint; else null."""
    c = as_column(c)
    return F.when(c.rlike(DIGITS_ONLY), c.try_cast("bigint"))


def parse_whole_int(c: Column | str) -> Column:
    """An optionally signed whole number within int range; else null."""
    c = as_column(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


def parse_plain_decimal(c: Column | str, data_type: str = "double") -> Column:
    """A plain decimal number (no grouping, no exponent) as ``data_type``."""
    c = as_column(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(data_type))


def parse_finite_number(c: Column | str) -> Column:
    """A number with optional sign, point and exponent, as a double.

    The cheap cast runs first; the shape check only runs on values that
    cast, so ids, names and e-mails cost one failed cast each.
    """
    c = as_column(c)
    trimmed = F.trim(c)
    number = trimmed.try_cast("double")
    return F.when(number.isNotNull() & trimmed.rlike(FINITE_NUMBER), number)


def parse_rupees(c: Column | str) -> Column:
    """Rupee text such as ``₹1,29,999.50``: drop every ₹ and comma, read the
    rest as a decimal and truncate toward zero into an int (null when it is
    not a number or does not fit)."""
    digits = F.regexp_replace(as_column(c), CURRENCY_NOISE, "")
    as_decimal = F.when(digits.rlike(PLAIN_DECIMAL), digits.try_cast("decimal(38,6)"))
    return as_decimal.try_cast("int")


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` as a date; impossible dates and other text give null."""
    c = as_column(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_shop_timestamp(c: Column | str) -> Column:
    """Either export layout as a timestamp in the session time zone (the
    pipeline pins it to UTC); anything else, or an impossible date, is null."""
    c = as_column(c)
    return F.coalesce(
        F.when(c.rlike(DAY_FIRST_SHAPE), F.try_to_timestamp(c, F.lit(DAY_FIRST_PATTERN))),
        F.when(c.rlike(ISO_SHAPE), F.try_to_timestamp(c, F.lit(ISO_PATTERN))),
    )


def exceeds_length(c: Column | str, limit: int) -> Column:
    """True when the value, without trailing spaces, has more than ``limit``
    characters (Unicode code points); null never exceeds."""
    return F.coalesce(F.length(F.rtrim(as_column(c))) > F.lit(limit), F.lit(False))
