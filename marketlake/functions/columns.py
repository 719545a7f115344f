"""Scalar column expressions.

Everything here compiles to JVM-side Catalyst expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; Spark would otherwise order NaN above every number."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clean_double(c: ColumnOrName) -> Column:
    """Cast to double and turn NaN into NULL."""
    return nan_to_null(_col(c).cast("double"))


def round_to_long(c: ColumnOrName) -> Column:
    """A floating quantity rounded to the nearest integer (halves away from zero).

    NaN becomes NULL; values outside the 64-bit range become NULL instead of
    failing the job.
    """
    d = clean_double(c)
    return F.round(d, 0).try_cast("bigint")


_BLANKS = r"^\s+|\s+$"
_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET = r"[+-]([01]\d|2[0-3]):[0-5]\d"


def _try_to_date(c: Column, fmt: str) -> Column:
    return F.call_function("try_to_date", c, F.lit(fmt))


def parse_date_text(c: ColumnOrName) -> Column:
    """Calendar date of a vendor date text, or NULL when it cannot be parsed.

    Accepted after trimming surrounding blanks: ``YYYY-MM-DD``,
    ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SS`` followed by a UTC offset
    such as ``-03:00`` (the date as written; the offset is not applied) and
    ``DD/MM/YYYY``. Impossible calendar dates give NULL. The time of day never
    moves the date.
    """
    t = F.regexp_replace(_col(c), _BLANKS, "")
    day = F.substring(t, 1, 10)
    return (
        F.when(t.rlike(f"^{_DATE}$"), _try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(f"^{_DATE} {_TIME}$"), _try_to_date(day, "yyyy-MM-dd"))
        .when(t.rlike(f"^{_DATE}T{_TIME}{_OFFSET}$"), _try_to_date(day, "yyyy-MM-dd"))
        .when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), _try_to_date(t, "dd/MM/yyyy"))
    )


def percent_text(c: ColumnOrName) -> Column:
    """A ratio as percent text with two decimals, e.g. 0.12345 -> ``12.35``.

    The percent ``p = x * 100`` is rounded as ``round(p * 100) / 100`` in double
    arithmetic, halves away from zero, and written in shortest decimal form
    with at least one fractional digit and no exponent. A negative value that
    rounds to zero prints ``-0.0``; NULL stays NULL so that a text template
    built with ``concat_ws`` prints nothing for it.
    """
    p = _col(c) * 100
    r = F.round(p * 100, 0) / 100
    plain = r.cast("string")
    # Java prints magnitudes from 1e7 up with an exponent; spell them out.
    spelled = F.regexp_replace(F.format_string("%.2f", r), r"(\.\d)0$", "$1")
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when((r == 0) & (p < 0), F.lit("-0.0"))
        .when(F.abs(r) >= 1e7, spelled)
        .otherwise(plain)
    )


# Relative tolerance under which two moving averages count as equal. Averages
# of the same prices summed in a different order differ by a few ulps
# (~1e-15 relative); genuinely different averages of quoted prices differ by
# far more than 1e-12.
AVERAGE_TOLERANCE = 1e-12


def strictly_greater(a: ColumnOrName, b: ColumnOrName, rel_tol: float = AVERAGE_TOLERANCE) -> Column:
    """``a > b`` for averages, ignoring floating-point noise; NULL inputs give false."""
    a, b = _col(a), _col(b)
    scale = F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(a - b > scale * rel_tol, F.lit(False))
