"""Energy and billing calculations. Amounts are exact decimals, so totals don't depend on summation order.

An amount that overflows its type becomes null, never an incorrect value. Queries report the cause in a
``problem`` column, and jobs quarantine the affected rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattwarden.functions.numbers import finite_or_null, fill_null
from wattwarden.functions.times import SECONDS_PER_HOUR

READING_SECONDS = 7
OPENING_UNITS = 50
FLAT_RATE = 35

UNITS_TYPE = "decimal(20,4)"
MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
UNITS_TOTAL_TYPE = "decimal(28,4)"

LOAD_TOO_LARGE = "load_too_large"
UNITS_TOO_LARGE = "units_too_large"
AMOUNT_TOO_LARGE = "amount_too_large"


def energy_kwh(total_load_kw: Column) -> Column:
    """Return the unrounded energy in kWh of readings whose loads sum to ``total_load_kw``."""
    return total_load_kw * READING_SECONDS / SECONDS_PER_HOUR


def reading_units(load_kw: Column) -> Column:
    """Return the units one reading adds to its meter, rounded half-even to four decimal places.

    A null load yields zero. The result is null if it overflows `UNITS_TYPE`, at loads from about 5 * 10^18 kW.
    """
    # A double has 17 significant digits, so one that overflows the first type fits the scale of the second.
    decimal_candidates = (
        F.bround(energy_kwh(load_kw.try_cast(f"decimal(30,{scale})")), 4)
        for scale in (18, 6)
    )
    exact_units = F.coalesce(*decimal_candidates)
    # Fast path: nearly all loads are whole milliwatts, where doubles give the same result at a third of the cost.
    milliwatts = F.rint(load_kw * 1e6)
    unscaled_units = F.rint(milliwatts * READING_SECONDS / (100 * SECONDS_PER_HOUR))
    fast_units = unscaled_units.cast("bigint").cast("decimal(12,0)") * _decimal_lit(
        "0.0001"
    )
    use_fast_path = (milliwatts / 1e6 == load_kw) & (F.abs(load_kw) < 1e6)
    return (
        F.when(use_fast_path, fast_units)
        .when(load_kw.isNull(), 0)
        .otherwise(exact_units)
        .try_cast(UNITS_TYPE)
    )


def opening_units(stored_units: Column) -> Column:
    """Round a meter's stored units to four decimal places, using the opening balance if null or non-finite."""
    return F.bround(fill_null(finite_or_null(stored_units), OPENING_UNITS), 4).try_cast(
        UNITS_TOTAL_TYPE
    )


def units_error_reason(units: Column, has_oversized_load: Column) -> Column:
    """Return the reason a meter's units are null or exclude a reading, or null if there is no error."""
    return (
        F.when(units.isNull(), UNITS_TOO_LARGE)
        .when(has_oversized_load, LOAD_TOO_LARGE)
        .alias("problem")
    )


def flat_estimate(units: Column) -> Column:
    """Return the portal's flat-rate bill estimate, truncated to a whole currency amount."""
    return (units * FLAT_RATE).try_cast("bigint")


def register_delta(previous_kwh: Column, current_kwh: Column) -> Column:
    """Return the units between two register readings to two decimal places, or null if the register decreased."""
    delta = current_kwh.try_cast("decimal(36,18)") - previous_kwh.try_cast(
        "decimal(36,18)"
    )
    # Values that overflow this decimal type are whole numbers, and subtract exactly if close enough to be billable.
    fallback_delta = F.when(
        delta.isNull(), (current_kwh - previous_kwh).try_cast(MONEY_TYPE)
    )
    return F.when(
        current_kwh >= previous_kwh, F.coalesce(_to_money(delta), fallback_delta)
    )


@dataclass(frozen=True)
class Tariff:
    """Price per unit, tax on the energy charge, and a fixed charge per billing period."""

    rate: Decimal = Decimal(50)
    tax_percent: Decimal = Decimal(17)
    fixed_charge: Decimal = Decimal(150)

    def charges(self, units: Column) -> dict[str, Column]:
        """Return the bill's line items, each rounded half-even before further use; null if ``units`` is null."""
        energy = _to_money(units * _decimal_lit(self.rate))
        tax = _to_money(
            energy * (_decimal_lit(self.tax_percent) * _decimal_lit("0.01"))
        )
        fixed = F.when(units.isNotNull(), _to_money(_decimal_lit(self.fixed_charge)))
        return {
            "energy_charges": energy,
            "tax_amount": tax,
            "fixed_charges": fixed,
            "total_bill": _to_money(energy + tax + fixed),
        }


STANDARD_TARIFF = Tariff()


def _decimal_lit(amount: Decimal | float | str) -> Column:
    return F.lit(Decimal(str(amount)))


def _to_money(amount: Column) -> Column:
    return F.bround(amount, 2).try_cast(MONEY_TYPE)
