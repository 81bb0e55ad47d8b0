"""Default job dates, based on the 2024 year-end export."""

from datetime import date, datetime

from commerce_mart.runs import Run

RUN_TIME = datetime(2025, 1, 1, 2, 0)
EXECUTION_ID = Run(RUN_TIME).execution_id
REPORT_DATE = RUN_TIME.date()

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2024, 12, 31)

# Models train on data before these cutoff dates and predict from the cutoff onwards.
TRAINING_END = date(2024, 7, 1)
FORECAST_START = date(2024, 9, 2)
