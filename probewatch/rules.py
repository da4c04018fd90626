"""Thresholds for the three data quality rules."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    """Thresholds for the moisture-range, battery-dropout and frozen-sensor rules.

    Attributes:
        moisture_min: Minimum valid soil moisture in percent, inclusive.
        moisture_max: Maximum valid soil moisture in percent, inclusive.
        low_battery_v: Voltages strictly below this threshold count as low.
        frozen_run_rows: Minimum number of consecutive equal temperatures in a frozen run.
    """

    moisture_min: Decimal = Decimal("0")
    moisture_max: Decimal = Decimal("100")
    low_battery_v: Decimal = Decimal("2.8")
    frozen_run_rows: int = 12

    def __post_init__(self) -> None:
        if self.moisture_min > self.moisture_max:
            raise ValueError("moisture_min must not exceed moisture_max")
        if self.frozen_run_rows < 1:
            raise ValueError("frozen_run_rows must be at least 1")


DEFAULT_RULES = Rules()
