"""Default reporting dates for jobs, fixed at the 2023 year-end close.

Fixed defaults make jobs reproducible when no dates are passed. In the operators and the CLI,
``as_of`` defaults to the current time instead. Passing ``as_of=None`` to a job also uses the current time.
"""

from datetime import date, datetime, timezone

AS_OF = datetime(2024, 1, 3, 12, tzinfo=timezone.utc)
YEAR_START = date(2023, 1, 1)
YEAR_END = date(2024, 1, 1)
LAST_FULL_DAY = date(2024, 1, 2)
