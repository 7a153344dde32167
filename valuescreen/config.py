"""Configuration for a screening run."""

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column

EPS_YEARS = 10

Threshold = float | Column


@dataclass(frozen=True)
class Limits:
    """Valuation constants and rule thresholds.

    Each limit is normally a number. It may also be a Column, which lets parameter sweeps and
    searches evaluate many parameter sets in a single pass with the same formulas.
    """

    # Valuation: value = EPS * (base_multiple + growth_slope * annual growth above the hurdle).
    base_multiple: Threshold = 8.5
    growth_slope: Threshold = 2.0
    growth_hurdle_pct: Threshold = 31.14
    entry_multiple: Threshold = 15.0

    # Thresholds for the six preconditions.
    eligible_pe: Threshold = 20.0
    eligible_pb: Threshold = 3.0
    eligible_growth_5y_pct: Threshold = 30.0
    eligible_debt_equity: Threshold = 1.0
    eligible_market_cap_bn: Threshold = 10.0
    eligible_yield_pct: Threshold = 0.0

    # Thresholds for the scored tests.
    min_pretax_income_m: Threshold = 50.0
    min_revenue_m: Threshold = 600.0
    min_current_ratio: Threshold = 2.0
    min_dividend_years: Threshold = 20.0
    min_growth_pct: Threshold = 66.3
    max_pe: Threshold = 15.0
    max_price_to_assets: Threshold = 22.5
    min_margin_of_safety: Threshold = 1.0


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class ScreenConfig:
    """Screening criteria and handling of invalid or missing data for a single run.

    Attributes:
        year: Latest fiscal year of the ten-year EPS history, and the year up to which the
            dividend record is counted. Quotes, statements and actions are always the latest.
        run_at: UTC timestamp written to every row of the run as ``last_update``.
        limits: Valuation constants and rule thresholds.
        mean_years: Number of years in each of the recent and older EPS means.
        strict: Also reject tickers without return on equity, current ratio or a numeric
            long-term debt ratio, instead of defaulting those to zero.
        gaps_as_nan: Treat missing values as NaN, which sorts above every number and can earn points.
            Only for comparison with scores computed that way; by default they earn no points.
        fail_on_reject: Fail before writing any results if a ticker cannot be screened.
    """

    year: int
    run_at: datetime = field(default_factory=utc_now)
    limits: Limits = Limits()
    mean_years: int = 3
    strict: bool = False
    gaps_as_nan: bool = False
    fail_on_reject: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.year, int) or not 0 <= self.year <= 9999:
            raise ValueError(
                f"year must be an integer of up to four digits, not {self.year!r}"
            )
        if not 1 <= self.mean_years <= EPS_YEARS // 2:
            raise ValueError(
                f"mean_years must be 1 to {EPS_YEARS // 2}, not {self.mean_years}"
            )
        if self.run_at.tzinfo is not None:
            raise ValueError("run_at must be a UTC time without a zone")
