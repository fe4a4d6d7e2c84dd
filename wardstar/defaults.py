"""Default dates for the predefined queries.

Queries never read the system clock, so runs are reproducible.
"""

from datetime import date

# Date of the initial load. The source extract is an end-of-day snapshot for this date.
LOAD_DATE = date(2025, 12, 31)

# First date not covered by the extract; the change log starts here.
HIGH_WATER_MARK = date(2026, 1, 1)

# Date on which the change log is merged into the warehouse.
REFRESH_DATE = date(2026, 4, 1)

# Inclusive date range of the calendar dimension.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2026, 12, 31)
