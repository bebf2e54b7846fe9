"""Calendar attributes of a date, independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column

from gridtally.domain import SEASONS
from gridtally.functions.expressions import literal, aliased_exprs

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def calendar_columns(*attributes: str, day: str = "day") -> list[Column]:
    """Return the requested attributes of the date column ``day``, aliased by attribute name.

    ``day_of_week`` starts at Monday = 0 and ``season_no`` at Winter = 0.
    ``season_code``, used by the models, encodes the seasons in alphabetical order.
    """
    season_no = f"int(month({day}) % 12 div 3)"
    season_codes = [sorted(SEASONS).index(season) for season in SEASONS]
    exprs = {
        "year": f"year({day})",
        "month": f"month({day})",
        "month_name": f"{literal(MONTH_NAMES)}[month({day}) - 1]",
        "day_of_week": f"weekday({day})",
        "day_of_week_name": f"{literal(WEEKDAY_NAMES)}[weekday({day})]",
        "season": f"{literal(SEASONS)}[{season_no}]",
        "season_no": season_no,
        "season_code": f"{literal(season_codes)}[{season_no}]",
    }
    return aliased_exprs(**{attribute: exprs[attribute] for attribute in attributes})
