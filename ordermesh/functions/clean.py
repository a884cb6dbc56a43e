"""Column expressions that clean raw feed values.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and never leave the JVM. Each takes and returns a ``Column``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed around pincodes and quantities: space, tab, newline,
# carriage return, vertical tab and form feed.
_WS = "[ \\t\\n\\r\\u000B\\f]"
# A plain decimal, optionally surrounded by the whitespace above (Spark's cast trims it).
_PLAIN_DECIMAL = "^[ \\t\\n\\r\\u000B\\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[ \\t\\n\\r\\u000B\\f]*$"
# yyyy-MM-ddTHH:mm:ss with hours, minutes and seconds in range; the date is checked by the cast.
_ISO_SECONDS = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (Spark's trim keeps tabs)."""
    return F.regexp_replace(_col(c), f"^{_WS}+|{_WS}+$", "")


def parse_iso_seconds(c: Column | str) -> Column:
    """Parse the first 19 characters as ``yyyy-MM-ddTHH:mm:ss`` into a zone-less timestamp.

    Anything else (a space for the ``T``, junk, an impossible date or time)
    gives NULL. Suffixes such as ``.123Z`` or ``+05:30`` are ignored. One
    regular expression fixes the shape and the time ranges; the cast to a
    zone-less timestamp rejects impossible dates and never consults the
    session time zone.
    """
    s = F.substring(_col(c), 1, 19)
    return F.when(s.rlike(_ISO_SECONDS), s.try_cast("timestamp_ntz"))


def order_day_from_text(c: Column | str) -> Column:
    """Order day of a created-at text: the date of :func:`parse_iso_seconds`."""
    s = F.substring(_col(c), 1, 19)
    return F.when(s.rlike(_ISO_SECONDS), F.substring(s, 1, 10).try_cast("date"))


def rounded_qty(c: Column | str) -> Column:
    """Quantity text as a whole number, rounded half away from zero.

    Surrounding whitespace is ignored; anything that is not a plain decimal
    (``abc``, ``1 kg``, ``1,000``, ``1e3``, blank) gives NULL.
    """
    col = _col(c)
    return F.when(col.rlike(_PLAIN_DECIMAL), col.try_cast("decimal(38,0)"))


def not_excluded_seller(c: Column | str, excluded: Iterable[str]) -> Column:
    """True for a non-NULL seller app not in the excluded list (compared verbatim)."""
    excluded = list(excluded)
    col = _col(c)
    cond = col.isNotNull()
    if excluded:
        cond = cond & ~col.isin(excluded)
    return cond


def default_status(c: Column | str, default: str) -> Column:
    """Trimmed order status; NULL or blank becomes ``default``."""
    return F.coalesce(F.nullif(F.trim(_col(c)), F.lit("")), F.lit(default))


def null_masked_pincode(c: Column | str) -> Column:
    """NULL when the upper-cased pincode contains ``XXX`` or ``*``; otherwise unchanged."""
    col = _col(c)
    return F.when(~(F.upper(col).contains("XXX") | col.contains("*")), col)


def tag_domain(c: Column | str, code: str, tag: str, other: str) -> Column:
    """``tag`` when the trimmed domain code equals ``code``, else ``other`` (NULL included)."""
    return F.when(F.trim(_col(c)) == code, F.lit(tag)).otherwise(F.lit(other))


def order_provider_key(app: Column | str, provider: Column | str) -> Column:
    """``app-provider`` in lower case, each side trimmed; NULL if either is NULL."""
    return F.concat(F.lower(F.trim(_col(app))), F.lit("-"), F.lower(F.trim(_col(provider))))


def catalogue_provider_key(app: Column | str, provider: Column | str) -> Column:
    """``app__provider`` with a NULL part read as empty."""
    return F.concat_ws("", _col(app), F.lit("__"), _col(provider))


def logistics_provider_key(provider: Column | str, carrier: Column | str) -> Column:
    """``provider_carrier`` with a NULL part skipped, trimmed of surrounding spaces."""
    return F.trim(F.concat_ws("", _col(provider), F.lit("_"), _col(carrier)))


def shipment_status(c: Column | str) -> Column:
    up = F.upper(_col(c))
    return F.when(up == "COMPLETED", F.lit("Delivered")).when(up == "CANCELLED", F.lit("Cancelled")).otherwise(
        F.lit("In Process")
    )


def numeric_pincode(c: Column | str) -> Column:
    """All-digit text becomes its integer as text (leading zeros lost); anything else ``-1``."""
    col = _col(c)
    no_zeros = F.regexp_replace(col, "^0+", "")
    return F.when(col.rlike(r"^[0-9]+\z"), F.when(no_zeros == "", F.lit("0")).otherwise(no_zeros)).otherwise(F.lit("-1"))


def undefined_if_blank(c: Column | str) -> Column:
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit("Undefined"))


def any_contains_lower(c: Column | str, markers: Iterable[str]) -> Column:
    low = F.lower(_col(c))
    cond = F.lit(False)
    for m in markers:
        cond = cond | low.contains(m)
    return cond


def _idiv(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs, exact at any magnitude."""
    return F.call_function("div", a, b)


def hundredths_share(num: Column | str, den: Column | str) -> Column:
    """``num * 100 / den`` rounded half away from zero to 2 decimals, in exact integer arithmetic.

    Computes the hundredths as ``(20000*|num| + den) div (2*den)``, applies the
    sign, then divides by 100 as a double. NULL when ``den`` is 0 or NULL.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    hundredths = _idiv(F.lit(20000) * F.abs(n) + d, F.lit(2) * d)
    signed = F.when(n < 0, -hundredths).otherwise(hundredths)
    return F.when(d > 0, signed.cast("double") / F.lit(100.0))


def whole_percent(num: Column | str, den: Column | str) -> Column:
    """``hundredths_share`` rounded again, half away from zero, to a whole number."""
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    hundredths = _idiv(F.lit(20000) * F.abs(n) + d, F.lit(2) * d)
    whole = _idiv(hundredths + F.lit(50), F.lit(100))
    return F.when(d > 0, F.when(n < 0, -whole).otherwise(whole).cast("int"))


def period_label(start: Column | str, end: Column | str, sep: str) -> Column:
    """``Mon DD, YYYY<sep>Mon DD, YYYY``."""
    return F.concat(F.date_format(_col(start), "MMM dd, yyyy"), F.lit(sep), F.date_format(_col(end), "MMM dd, yyyy"))
