"""Column-level cleansing and conforming rules.

Every rule is a pure function from ``Column`` to ``Column`` built only from
``pyspark.sql.functions``, so it compiles into whole-stage generated code and
never leaves the JVM.  Rules read their inputs as they were before any other
rule ran; models apply them in one ``select`` so that no rule sees another's
output.

Text trimming removes the space character (U+0020) only, as Spark's ``trim``
does; tabs and other white space are kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Code tables: the code (after trimming and upper-casing) and its label.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Country spellings that are standardized; any other value passes through trimmed.
COUNTRY_SYNONYMS = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Prefix on ERP demographics ids that CRM customer numbers do not carry.
ERP_ID_PREFIX = "NAS"

# Raw product keys: characters 1-5 are the category prefix, 7 onward the product number.
CATEGORY_PREFIX_LENGTH = 5
PRODUCT_NUMBER_START = 7

_TO_END = 2_147_483_647


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_key(c: str | Column) -> Column:
    """Match form of a text key: upper case, trailing spaces dropped.

    Text keys from different systems are joined, grouped and compared on this form,
    so that ``'cx1 '`` and ``'CX1'`` name the same customer.
    """
    return F.upper(F.rtrim(col(c)))


def trim_spaces(c: str | Column) -> Column:
    """Remove spaces at both ends; NULL stays NULL and an all-space value becomes empty."""
    return F.trim(col(c))


def code_of(c: str | Column) -> Column:
    """A raw code as it is looked up: trimmed of spaces and upper-cased."""
    return F.upper(F.trim(col(c)))


def decode_codes(c: str | Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a raw code to its label; anything unmapped, NULL included, gets ``default``."""
    code = code_of(c)
    out = None
    for key, label in mapping.items():
        out = (F.when(code == key, label) if out is None else out.when(code == key, label))
    return F.lit(default) if out is None else out.otherwise(default)


def standardize_country(c: str | Column) -> Column:
    """Known country codes to names, NULL or blank to Unknown, other values trimmed."""
    raw = col(c)
    code = code_of(raw)
    out = None
    for key, label in COUNTRY_SYNONYMS.items():
        out = F.when(code == key, label) if out is None else out.when(code == key, label)
    return out.when(raw.isNull() | (F.trim(raw) == ""), UNKNOWN).otherwise(F.trim(raw))


def category_id(prd_key: str | Column) -> Column:
    """Category id of a raw product key: its first five characters, ``-`` read as ``_``."""
    return F.replace(F.substring(col(prd_key), 1, CATEGORY_PREFIX_LENGTH), F.lit("-"), F.lit("_"))


def product_number(prd_key: str | Column) -> Column:
    """Product number of a raw product key: from the seventh character on (empty if shorter)."""
    return F.substring(col(prd_key), PRODUCT_NUMBER_START, _TO_END)


def fill_default(c: str | Column, value) -> Column:
    """Replace NULL with a default; every other value, negatives included, is kept."""
    return F.coalesce(col(c), F.lit(value))


def int_date_text_ok(c: str | Column) -> Column:
    """True when an integer date is non-zero and spells exactly eight characters."""
    raw = col(c)
    return (raw != 0) & (F.length(raw.cast("string")) == 8)


def _int_date_parts(raw: Column) -> tuple[Column, Column, Column]:
    return (
        F.floor(raw / 10000).cast("int"),
        (F.floor(raw / 100) % 100).cast("int"),
        (raw % 100).cast("int"),
    )


def int_date_value(c: str | Column) -> Column:
    """The date an eight-digit positive ``yyyyMMdd`` integer spells, or NULL if none.

    Built from integer arithmetic and ``make_date`` rather than a text formatter:
    the month must be 1-12 and the day must exist in that month.
    """
    raw = col(c)
    year, month, day = _int_date_parts(raw)
    month_ok = (month >= 1) & (month <= 12)
    first_of_month = F.make_date(year, F.when(month_ok, month).otherwise(F.lit(1)), F.lit(1))
    day_ok = (day >= 1) & (day <= F.dayofmonth(F.last_day(first_of_month)))
    return F.when((raw > 0) & month_ok & day_ok, F.make_date(year, month, day))


def parse_int_date(c: str | Column, strict: bool = True) -> Column:
    """Read an integer ``yyyyMMdd`` date.

    NULL, 0 and values whose decimal text (sign included) is not eight characters
    long become NULL.  An eight-character value that is no real date (month 13,
    30 February, a negative seven-digit number) fails the job when ``strict``,
    and becomes NULL otherwise.
    """
    raw = col(c)
    parsed = int_date_value(raw)
    if strict:
        parsed = F.coalesce(
            parsed,
            F.raise_error(
                F.concat(F.lit("impossible yyyyMMdd date: "), raw.cast("string"))
            ).cast("date"),
        )
    return F.when(int_date_text_ok(raw), parsed)


def null_after(c: str | Column, as_of: Column) -> Column:
    """NULL when the date lies after ``as_of`` (a date counts as its midnight); else kept."""
    d = col(c)
    return F.when(d.cast("timestamp_ntz") <= as_of, d)


def expected_amount(quantity: str | Column, price: str | Column) -> Column:
    """Quantity times the absolute unit price; NULL if either is NULL."""
    return col(quantity) * F.abs(col(price))


def repair_amount(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Recompute a line amount that is NULL, not positive, or unequal to quantity x |price|.

    A comparison with NULL is not true, so a NULL price keeps a present amount.
    """
    amt = col(amount)
    expected = expected_amount(quantity, price)
    bad = amt.isNull() | (amt <= 0) | (amt != expected)
    return F.when(bad, expected).otherwise(amt)


def int_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Integer division truncating toward zero, as an ``int``; NULL when dividing by zero."""
    den = F.nullif(col(denominator), F.lit(0))
    return F.call_function("div", col(numerator), den).cast("int")


def repair_price(amount: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Derive a NULL or non-positive unit price from the raw amount and quantity."""
    p = col(price)
    return F.when(p.isNull() | (p <= 0), int_divide(amount, quantity)).otherwise(p)


def strip_prefix(c: str | Column, prefix: str = ERP_ID_PREFIX) -> Column:
    """Remove one leading ``prefix``, matched in any letter case."""
    raw = col(c)
    return F.when(
        F.upper(F.substring(raw, 1, len(prefix))) == prefix.upper(),
        F.substring(raw, len(prefix) + 1, _TO_END),
    ).otherwise(raw)


def strip_separators(c: str | Column, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(col(c), F.lit(sep), F.lit(""))


def prefer_source(primary: str | Column, secondary: str | Column, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is unknown, then the secondary, then ``unknown``."""
    return F.coalesce(F.nullif(col(primary), F.lit(unknown)), col(secondary), F.lit(unknown))


def has_leading_space(c: str | Column) -> Column:
    """A space comes before the first non-space character (all-space and NULL do not count)."""
    raw = col(c)
    return raw.startswith(" ") & (F.ltrim(raw) != "")


def differs_from_trimmed(c: str | Column) -> Column:
    """Leading or trailing spaces are present (NULL does not count)."""
    raw = col(c)
    return raw != F.trim(raw)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, counting second boundaries crossed."""
    return F.timestamp_diff(
        "SECOND", F.date_trunc("second", col(start)), F.date_trunc("second", col(end))
    )
