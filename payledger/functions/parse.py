"""Typed values from portal text: dates, amounts and url parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payledger.functions.text import strip, _col

AMOUNT_TYPE = "decimal(18,2)"


def is_blank(c) -> Column:
    """NULL, or nothing but white space."""
    s = strip(c)
    return s.isNull() | (s == "")


def dmy_date(c) -> Column:
    """Parse day/month/year (one or two digits for day and month).

    Blank or NULL gives NULL; so does an impossible date such as 30/02/2021,
    which :func:`dmy_date_error` flags.
    """
    s = strip(c)
    return F.when(s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(s, "d/M/yyyy"))


def dmy_date_error(c) -> Column:
    """True when a non-blank value does not parse as a real day/month/year date."""
    return (~is_blank(c)) & dmy_date(c).isNull()


def amount(c) -> Column:
    """Drop grouping commas and read as decimal(18,2); unparsable gives NULL."""
    s = F.regexp_replace(strip(c), ",", "")
    return F.when(s == "", F.lit(None).cast(AMOUNT_TYPE)).otherwise(s.try_cast(AMOUNT_TYPE))


def capture(c, pattern: str, group: int = 1) -> Column:
    """First regex capture, NULL when the pattern does not match."""
    col = _col(c)
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, group))


# Order number of a status page url (the parameter is followed by fin_year).
STATUS_FTO_PATTERN = r"fto_no=(.*FTO_\d+)&fin_year"
# Order number of a branch or material page url (followed by source).
DETAIL_FTO_PATTERN = r"fto_no=(.*FTO_\d+)&source"


def canonical_url(c) -> Column:
    """The url without its ``Digest`` parameter (``&Digest=`` up to the next ``&`` or the end).

    The portal signs each link with a per-session Digest token, so a link
    and the stored fetch of the page it names differ in that token only.
    """
    return F.regexp_replace(_col(c), r"&Digest=[^&]*", "")
