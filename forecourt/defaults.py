"""Default settings for the built-in queries, which callers can override.

Only the CLI reads the system clock to decide which rows to process, so runs are reproducible on a later date.
"""

from datetime import date

TODAY = date(2024, 3, 3)
FIRST_YEAR = 2023

# Train/test split date: models are trained on earlier days and evaluated from this date onwards.
SCORE_FROM = date(2024, 2, 1)

FEED_BASE_URL = "https://feeds.fuel.example"
PAGE_BASE_URL = "https://www.fuel.example"
