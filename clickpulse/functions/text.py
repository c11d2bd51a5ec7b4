"""Report strings shown to users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_count(value: Column | str) -> Column:
    """A count with comma grouping and no decimals: 1234567 -> '1,234,567'."""
    return F.format_number(F.col(value) if isinstance(value, str) else value, 0)


def dollars(value: Column | str) -> Column:
    """'$' and the amount to two decimals with grouping; a negative amount gives '$-5.00'."""
    return F.concat(F.lit("$"), F.format_number(F.col(value) if isinstance(value, str) else value, 2))


def percent_text(value: Column | str) -> Column:
    """A rate as '12.3%'; NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNotNull(), F.format_string("%.1f%%", v))
