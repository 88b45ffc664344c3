"""Configurable thresholds for the billing audit."""

import tomllib
from dataclasses import dataclass, fields
from decimal import Decimal


@dataclass(frozen=True)
class AuditPolicy:
    """Business thresholds, shared by batch and streaming jobs to keep their results consistent.

    Amounts are ``Decimal`` because floats would make comparisons inexact.

    Attributes:
        tolerance_usd: Maximum difference treated as rounding rather than an error.
        possible_discount_pct: Maximum valid discount; higher values are data quality errors.
        allowed_discount_pct: Maximum discount permitted by business rules.
        abuse_mean_discount_pct: Mean discount above which a channel is flagged for abuse.
        abuse_leakage_usd: Leakage above which a channel is flagged for abuse.
        high_risk_leakage_usd: Leakage a customer must exceed to be high risk.
        high_risk_orders: Order count a customer must also exceed to be high risk.
        medium_risk_leakage_usd: Lower bound of medium risk, which extends to
            ``high_risk_leakage_usd``.
        high_band_percentile: Lower bound of the High band in the per-country ranking.
        medium_band_percentile: Lower bound of the Medium band in the per-country ranking.
        low_margin_pct: Gross margins below this are reported as low.
    """

    tolerance_usd: Decimal = Decimal("0.01")
    possible_discount_pct: Decimal = Decimal(100)
    allowed_discount_pct: Decimal = Decimal(80)
    abuse_mean_discount_pct: Decimal = Decimal(40)
    abuse_leakage_usd: Decimal = Decimal(1000)
    high_risk_leakage_usd: Decimal = Decimal(500)
    high_risk_orders: int = 5
    medium_risk_leakage_usd: Decimal = Decimal(100)
    high_band_percentile: int = 90
    medium_band_percentile: int = 70
    low_margin_pct: Decimal = Decimal(10)

    @classmethod
    def from_file(cls, path: str) -> "AuditPolicy":
        """Load a policy from a TOML file, using defaults for any thresholds it omits."""
        with open(path, "rb") as file:
            thresholds = tomllib.load(file, parse_float=Decimal)
        for name, value in thresholds.items():
            if name not in {field.name for field in fields(cls)}:
                raise ValueError(f"{path}: there is no threshold {name}")
            if type(value) not in (int, Decimal):
                raise ValueError(f"{path}: {name} must be a number")
        return cls(**thresholds)


DEFAULT_POLICY = AuditPolicy()
