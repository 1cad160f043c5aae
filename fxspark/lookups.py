"""Fixed classifications and watchlists used by the analyses.

Codes are matched exactly (case and spaces count); any other code is 'OTHER'.
Every operator takes these as parameters, so callers can pass their own.
"""

from __future__ import annotations

# Regions of the cross-region correlation: region -> member codes.
REGIONS: dict[str, tuple[str, ...]] = {
    "NORTH_AMERICA": ("USD", "CAD", "MXN"),
    "EUROPE": ("EUR", "GBP", "CHF", "SEK", "NOK"),
    "ASIA_PACIFIC": ("JPY", "CNY", "KRW", "SGD"),
    "OCEANIA": ("AUD", "NZD"),
    "LATIN_AMERICA": ("BRL", "ARS", "CLP"),
}

# Market groups of the group correlation: group -> member codes.
MARKET_GROUPS: dict[str, tuple[str, ...]] = {
    "MAJOR_DEVELOPED": ("USD", "EUR", "GBP", "JPY", "CHF", "CAD", "AUD", "NZD"),
    "SCANDINAVIAN": ("SEK", "NOK", "DKK"),
    "ASIAN_DEVELOPED": ("SGD", "HKD", "KRW"),
    "EMERGING_MARKETS": ("CNY", "INR", "BRL", "RUB", "ZAR", "MXN", "TRY"),
    "EASTERN_EUROPE": ("PLN", "HUF", "CZK", "RON"),
}

OTHER = "OTHER"

# Correlation strength labels: first threshold that the value exceeds wins.
STRENGTH_BANDS: tuple[tuple[float, str], ...] = (
    (0.8, "VERY_STRONG_POSITIVE"),
    (0.6, "STRONG_POSITIVE"),
    (0.4, "MODERATE_POSITIVE"),
    (0.2, "WEAK_POSITIVE"),
    (-0.2, "NEUTRAL"),
    (-0.4, "WEAK_NEGATIVE"),
    (-0.6, "MODERATE_NEGATIVE"),
    (-0.8, "STRONG_NEGATIVE"),
)
WEAKEST_BAND = "VERY_STRONG_NEGATIVE"

# Majors shown in the rolling statistics.
ROLLING_WATCHLIST: tuple[str, ...] = ("USD", "GBP", "JPY", "CAD", "AUD", "CHF")

# Currencies that get a next-day forecast.
FORECAST_WATCHLIST: tuple[str, ...] = ("USD", "INR", "AUD", "GBP", "SGD", "JPY")

# Weekday abbreviations in calendar order, as date_format(..., 'E') writes them.
WEEKDAYS: tuple[str, ...] = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

DEFAULT_BASE = "EUR"


def code_to_label(mapping: dict[str, tuple[str, ...]]) -> dict[str, str]:
    """Invert label -> codes into code -> label."""
    return {code: label for label, codes in mapping.items() for code in codes}
