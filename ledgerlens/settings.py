"""Defaults shared by the reports: date window, detector thresholds, lookups."""

from __future__ import annotations

from dataclasses import dataclass, field

# The reports cover complete months from January 1995 up to, but excluding,
# August 1998, whose data is incomplete.
DEFAULT_START = "1995-01-01 00:00:00"
DEFAULT_END = "1998-08-01 00:00:00"

# ISO 3166-1 alpha-3 codes of the 25 trading countries that the anomaly map
# knows, keyed by the nation name exactly as stored (case and spaces matter).
ISO3_CODES: dict[str, str] = {
    "ALGERIA": "DZA",
    "ARGENTINA": "ARG",
    "BRAZIL": "BRA",
    "CANADA": "CAN",
    "CHINA": "CHN",
    "EGYPT": "EGY",
    "ETHIOPIA": "ETH",
    "FRANCE": "FRA",
    "GERMANY": "DEU",
    "INDIA": "IND",
    "INDONESIA": "IDN",
    "IRAN": "IRN",
    "IRAQ": "IRQ",
    "JAPAN": "JPN",
    "JORDAN": "JOR",
    "KENYA": "KEN",
    "MOROCCO": "MAR",
    "MOZAMBIQUE": "MOZ",
    "PERU": "PER",
    "ROMANIA": "ROU",
    "RUSSIA": "RUS",
    "SAUDI ARABIA": "SAU",
    "UNITED KINGDOM": "GBR",
    "UNITED STATES": "USA",
    "VIETNAM": "VNM",
}

# Trailing range codes of the trend view and the calendar months they reach
# back from the latest month (both ends included).
TRAILING_RANGES: dict[str, int] = {"1M": 1, "3M": 3, "6M": 6, "1Y": 12, "2Y": 24}

# The label of the all-countries subtotal in the product report.
WORLD = "World"


@dataclass(frozen=True)
class Component:
    """One weighted term of the anomaly score.

    ``source`` is the detector column; its absolute value is multiplied by
    ``multiplier`` and divided by ``divisor``, clipped to [0, 100], and
    scaled by ``weight``.
    """

    name: str
    source: str
    multiplier: float
    divisor: float
    weight: float


@dataclass(frozen=True)
class ScoringSpec:
    """Thresholds and weights of the nation-month anomaly detectors.

    All comparisons against thresholds are strict. The weights sum to one, so
    the score lies between 0 and 100.
    """

    zscore_threshold: float = 2.0
    spike_threshold_pct: float = 30.0
    deviation_threshold_pct: float = 20.0
    iqr_k: float = 1.5
    rate_band_k: float = 2.0
    severity_edges: tuple[float, float, float] = (25.0, 50.0, 75.0)
    components: tuple[Component, ...] = field(
        default_factory=lambda: (
            Component("revenue_component", "revenue_zscore", 20.0, 1.0, 0.30),
            Component("orders_component", "orders_zscore", 20.0, 1.0, 0.20),
            Component("customers_component", "customers_zscore", 20.0, 1.0, 0.15),
            Component("aov_component", "aov_zscore", 20.0, 1.0, 0.10),
            Component("mom_component", "revenue_mom_change", 1.0, 3.0, 0.15),
            Component("deviation_component", "revenue_deviation_pct", 1.0, 2.0, 0.10),
        )
    )


DEFAULT_SPEC = ScoringSpec()
