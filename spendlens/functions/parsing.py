"""Parsing of landing text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text after trimming: a date, or a date and time separated
# by a space or T, with an optional fraction of up to six digits.
EVENT_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?\z"

WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c) -> Column:
    """Money text to decimal(15,2): drop every ``$`` and ``,``, trim, read as a
    decimal number (exponent allowed) rounded half-up to cents; anything else is NULL."""
    text = F.trim(F.regexp_replace(_col(c), r"[$,]", ""))
    return text.try_cast("decimal(15,2)")


def parse_event_time(c) -> Column:
    """Event-time text to timestamp_ntz; midnight for a bare date; NULL for any
    other text and for impossible dates."""
    text = F.trim(_col(c))
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def normalize_merchant(c) -> Column:
    """Merchant lower-cased with every character outside a-z, 0-9 and space removed (not trimmed)."""
    return F.regexp_replace(F.lower(_col(c)), r"[^a-z0-9 ]", "")


def mcc_number(c) -> Column:
    """Merchant category code read as a whole number after trimming (``05411`` is 5411); NULL otherwise."""
    text = F.trim(_col(c))
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))
