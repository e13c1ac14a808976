"""Business parameters shared by all jobs."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Business parameters that can be configured without changing model code.

    Attributes:
        as_of_date: the reference date for calculating customer ages.
        time_zone: the time zone that defines day boundaries for orders and promotions.
        calendar_start, calendar_end: the first and last day of the date dimension.
        frequency_limits: maximum purchase counts for the occasional, regular and frequent customer segments.
        value_limits: maximum revenue for the low, medium and high value customer segments.
    """

    as_of_date: date = date(2024, 2, 1)
    time_zone: str = "UTC"
    calendar_start: date = date(2022, 1, 1)
    calendar_end: date = date(2025, 12, 31)
    frequency_limits: tuple[int, int, int] = (25, 40, 63)
    value_limits: tuple[float, float, float] = (190, 310, 490)

    def __post_init__(self) -> None:
        if self.calendar_end < self.calendar_start:
            raise ValueError("the calendar ends before it starts")
        for limits in (self.frequency_limits, self.value_limits):
            if len(limits) != 3 or list(limits) != sorted(limits):
                raise ValueError(
                    f"expected three ascending segment limits, got {limits}"
                )


DEFAULTS = Settings()
