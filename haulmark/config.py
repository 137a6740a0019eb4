"""Thresholds, weights and fixed lists used by the broker analytics.

Every rule of the golden record and of the match score is a parameter so a
team can re-weight risk without touching the plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RiskRules:
    """Fraud class and composite risk score rules of the golden record."""

    # fraud class ladder (first match wins)
    high_dispute_count: int = 5
    high_disputed_invoices: int = 3
    medium_credit_below: int = 500
    medium_days_above: int = 60
    # composite score: credit points per band (upper bound exclusive)
    credit_bands: tuple[tuple[int, int], ...] = ((400, 40), (550, 25), (700, 10))
    # composite score: payment points per band (lower bound exclusive), highest first
    days_bands: tuple[tuple[int, int], ...] = ((60, 25), (45, 15))
    double_broker_points: int = 30
    weather_points: tuple[tuple[str, int], ...] = (("HIGH", 10), ("MEDIUM", 5))
    # invoices paid later than this many days count as late
    late_after_days: int = 45


@dataclass(frozen=True)
class ScoreRules:
    """Weights of the driver/load match score and its tiers."""

    credit_cap: float = 850.0
    credit_weight: float = 0.30
    risk_weight: float = 0.30
    rate_weight: float = 0.20
    rate_cap_per_mile: float = 4.0
    days_weight: float = 0.20
    days_horizon: float = 90.0
    blocked_fraud_levels: tuple[str, ...] = ("HIGH", "CRITICAL")
    # tier thresholds: (lower bound inclusive, tier), highest first; anything
    # above zero that misses them is WEAK_MATCH, the rest NO_MATCH
    tiers: tuple[tuple[float, str], ...] = (
        (0.8, "STRONG_MATCH"),
        (0.6, "GOOD_MATCH"),
        (0.4, "MEDIUM_MATCH"),
    )


# The ten load numbers the recommendation batch scores for every driver.
RECOMMENDED_LOAD_NUMBERS: tuple[int, ...] = (4531, 279, 3021, 98, 51, 73, 4560, 4712, 1, 500)


@dataclass(frozen=True)
class Settings:
    risk: RiskRules = field(default_factory=RiskRules)
    score: ScoreRules = field(default_factory=ScoreRules)
    load_numbers: tuple[int, ...] = RECOMMENDED_LOAD_NUMBERS


DEFAULT = Settings()
