"""Default date parameters for the built-in queries."""

from datetime import date, datetime

from adtally.functions.times import Period

REPORT_PERIOD = Period(date(2024, 11, 1), date(2024, 11, 30))
DASHBOARD_CUTOFF = date(2024, 10, 1)
CLICKS_ANCHOR = datetime(2024, 11, 13, 3, 1, 37)
LAST_DOCUMENT_LOAD = datetime(2024, 12, 24, 12)
TRAINING_END = date(2024, 12, 1)
