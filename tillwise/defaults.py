"""Default job parameters."""

from datetime import date

SEED = 42

# Order ids start here; all other ids start at 1.
FIRST_ORDER_ID = 1001


def date_or_today(day: date | None) -> date:
    """Return ``day``, or the driver's current local date if it is None."""
    return day or date.today()
