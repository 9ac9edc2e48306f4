"""Default parameters for the standard reports."""

from datetime import date

MIN_COST = 10
MIN_PERCENT = 0
TOP_ROWS = 10
TOP_RUNNING_COSTS = 100
PROJECT_ID = "core-platform-prod"
INVOICE_DATE = date(2024, 1, 31)
MONTH = INVOICE_DATE.replace(day=1)
ARCHIVE_BEFORE = date(2023, 4, 1)
