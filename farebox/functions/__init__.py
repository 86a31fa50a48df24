"""Column expressions: date-time reading, calendar parts and exact means."""

from farebox.functions.datetimes import WALLCLOCK_PATTERN, parse_wallclock_text, to_wallclock
from farebox.functions.means import exact_mean, exact_parts, float_mean, mean_from_parts

__all__ = [
    "WALLCLOCK_PATTERN",
    "parse_wallclock_text",
    "to_wallclock",
    "exact_mean",
    "exact_parts",
    "mean_from_parts",
    "float_mean",
]
