"""Domain constants and default parameters."""

from datetime import date

# A day is wet if precipitation strictly exceeds the threshold; "damp" is the legacy threshold.
RAIN_THRESHOLD_MM = 1.0
DAMP_THRESHOLD_MM = 0.1

# Date range of the downloaded history, and start date of the holdout set.
HISTORY_START = date(1980, 1, 1)
HISTORY_END = date(2025, 12, 31)
HOLDOUT_START = date(2024, 1, 1)

# Hourly history is requested in chunks of this many calendar years.
HOURLY_CHUNK_YEARS = 2

# Inclusive hour ranges of the two dayparts, in local time.
MORNING_HOURS = (6, 9)
AFTERNOON_HOURS = (15, 18)

# Maximum number of rows to fill at the start of each run of missing values.
MAX_FILLED_ROWS = 3

# Input window around a forecast run's issue date, and the forecast horizon, in days.
RECENT_DAYS_BEFORE = 40
RECENT_DAYS_AFTER = 5
FORECAST_DAYS = 4

# Number of features listed in the importance and attribution reports.
TOP_INPUTS = 15

SEED = 42
