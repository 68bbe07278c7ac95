"""Default parameters of the gap study.

These are the values the original study used; every job takes them as
keyword arguments so a caller can change them.
"""

import datetime as _dt

# Provider tickers are the exchange symbol followed by this suffix.
TICKER_SUFFIX = ".NS"

# The exchange clock is India Standard Time, UTC+05:30, with no daylight saving.
EXCHANGE_UTC_OFFSET_MINUTES = 330

# Gap band screened by the report, in percent, both ends inclusive.
GAP_LOW = -8.0
GAP_HIGH = -2.0

# Share of the gap that may remain when the recovery target is reached:
# target = prev_close + REMAINING * (open - prev_close).
REMAINING = 0.2

# Bars must start strictly before this local time of day.
CUTOFF = "12:30"

# Rows in the rolling mean volume (this row and up to 29 before it).
ROLLING_ROWS = 30

# Trailing lookback of the daily feature job, in calendar months, and its end.
LOOKBACK_MONTHS = 3
AS_OF = _dt.date(2024, 12, 31)

# Regular 5-minute session grid: first and last bar start, local time.
SESSION_FIRST_BAR = "09:15"
SESSION_LAST_BAR = "15:25"
BAR_MINUTES = 5
