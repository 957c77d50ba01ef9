"""Human-readable number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.numbers import to_decimal, divide_and_round

# Size units in increasing powers of 1,024.
BYTE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")


def count_text(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``1234567`` as ``1,234,567``."""
    return F.format_number(count, 0)


def byte_text(size: Column) -> Column:
    """Format bytes in the largest applicable unit, rounded half-even to one decimal, e.g. ``1280`` as ``1.2 KB``."""
    magnitude = F.abs(to_decimal(size))
    unit_index = sum(
        (magnitude >= 1024**power).cast("int") for power in range(1, len(BYTE_UNITS))
    )
    unit_size = F.get(
        F.lit([1024**power for power in range(len(BYTE_UNITS))]), unit_index
    )
    scaled_size = divide_and_round(size, unit_size, 1)
    return F.concat(
        scaled_size.cast("string"),
        F.lit(" "),
        F.get(F.lit(list(BYTE_UNITS)), unit_index),
    )


def hour_text(hour: Column) -> Column:
    """Format an hour as a time of day, e.g. ``7`` as ``07:00``."""
    return F.format_string("%02d:00", hour)


def percent_text(share: Column) -> Column:
    """Format a decimal ratio as a percentage, rounded half-even to two decimals, e.g. ``0.012250`` as ``1.22%``."""
    percent = (F.bround(share, 4) * 100).cast("decimal(30,2)")
    return F.concat(percent.cast("string"), F.lit("%"))
