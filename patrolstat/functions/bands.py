"""Time-of-day bands over the integer HHMM occurrence time.

The bands are data, not code: a list of (label, ranges) with inclusive bounds, from which
both the native CASE expression and the equivalent Python function are built. Times are
not validated, so 2400 and -5 fall in the night band, and the gaps 460-499, 1160-1199,
1660-1699 and 2060-2099 have no band.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Part-of-day labels used in the reports (morning, afternoon, evening, night).
MORNING = "Πρωί"
AFTERNOON = "Απόγευμα"
EVENING = "Βράδυ"
NIGHT = "Νύχτα"

# Inclusive HHMM ranges per label; None marks an open end.
Band = tuple[str, Sequence[tuple[int | None, int | None]]]
DEFAULT_BANDS: tuple[Band, ...] = (
    (MORNING, ((500, 1159),)),
    (AFTERNOON, ((1200, 1659),)),
    (EVENING, ((1700, 2059),)),
    (NIGHT, ((2100, None), (None, 459))),
)


def _range_test(c: Column, lo: int | None, hi: int | None) -> Column:
    if lo is None and hi is None:
        return c.isNotNull()
    if lo is None:
        return c <= hi
    if hi is None:
        return c >= lo
    return c.between(lo, hi)


def time_band(hhmm: Column | str, bands: Sequence[Band] = DEFAULT_BANDS) -> Column:
    """Label of the first band whose ranges contain the time; NULL when none does."""
    c = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    expr = None
    for label, ranges in bands:
        test = None
        for lo, hi in ranges:
            t = _range_test(c, lo, hi)
            test = t if test is None else (test | t)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def time_band_python(bands: Sequence[Band] = DEFAULT_BANDS) -> Callable[[int | None], str | None]:
    """The same labelling as a plain Python function, for callers who pass their own UDF."""
    frozen = tuple((label, tuple(ranges)) for label, ranges in bands)

    def label_of(hhmm: int | None) -> str | None:
        if hhmm is None:
            return None
        for label, ranges in frozen:
            for lo, hi in ranges:
                if (lo is None or hhmm >= lo) and (hi is None or hhmm <= hi):
                    return label
        return None

    return label_of
