"""Work calendar: reporting periods, shifts and schedule groups."""

from collections.abc import Mapping, Sequence
from datetime import time

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, map_from_arrays

from gaugehouse.functions.expressions import ColumnOrName, column, first_match
from gaugehouse.functions.text import strip_whitespace

# Each band is a half-open interval [start, end). It wraps past midnight if its end precedes its start.
TimeBands = Mapping[str, tuple[time, time]]

# The six reporting periods of a working day.
PERIODS: TimeBands = {
    "P1": (time(8, 0), time(10, 35)),
    "P2": (time(11, 0), time(14, 35)),
    "P3": (time(15, 0), time(18, 35)),
    "P4": (time(18, 35), time(20, 5)),
    "P5": (time(20, 30), time(1, 50)),
    "P6": (time(2, 15), time(5, 5)),
}

# The two shifts of a working day.
SHIFTS: TimeBands = {
    "Day": (time(8, 0), time(18, 30)),
    "Night": (time(19, 0), time(5, 0)),
}

# The weekdays covered by each schedule group.
SCHEDULE_GROUPS: Mapping[str, Sequence[str]] = {
    "Front End": ("Sun", "Mon", "Tue"),
    "Midweek": ("Wed",),
    "Back End": ("Thu", "Fri", "Sat"),
}
UNKNOWN_GROUP = "unknown"


def assign_band(minute_of_day: ColumnOrName, bands: TimeBands) -> Column:
    """Return the label of the first band (e.g. period or shift) containing ``minute_of_day``; null if none does."""
    minute = column(minute_of_day)

    def is_in_band(start: time, end: time) -> Column:
        at_or_after_start = minute >= start.hour * 60 + start.minute
        before_end = minute < end.hour * 60 + end.minute
        return (
            at_or_after_start & before_end
            if start <= end
            else at_or_after_start | before_end
        )

    return first_match(
        (is_in_band(start, end), label) for label, (start, end) in bands.items()
    )


def assign_schedule_group(
    day_name: ColumnOrName, groups: Mapping[str, Sequence[str]] = SCHEDULE_GROUPS
) -> Column:
    """Map a three-letter weekday to its schedule group, ignoring case and padding; ``unknown`` if unmatched."""
    group_by_day = {
        day.lower(): label for label, days in groups.items() for day in days
    }
    group_map = map_from_arrays(
        lit(list(group_by_day)), lit(list(group_by_day.values()))
    )
    return coalesce(group_map[lower(strip_whitespace(day_name))], lit(UNKNOWN_GROUP))
