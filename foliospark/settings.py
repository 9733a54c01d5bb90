"""Default business dates for the entry points."""

from datetime import date

from foliospark.functions.dates import Calendar

CALENDAR = Calendar(date(2023, 1, 1), date(2026, 12, 31))
RUN_DATE = date(2026, 8, 1)
LAST_TRADING_DAY = date(2026, 6, 30)
