"""Configurable index methodology. The basket, chains and geography are input tables, not settings."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


@dataclass(frozen=True)
class ScaleBand:
    """Scaling rule: divide a file's prices by ``factor`` if its median anchor price is in (``above``, ``up_to``]."""

    above: float
    up_to: float
    factor: int


@dataclass(frozen=True)
class Method:
    """Thresholds and calendar settings. The defaults match the published index."""

    # Detects files priced in hundredths or ten-thousandths of a peso. An empty tuple disables detection.
    scale_bands: tuple[ScaleBand, ...] = (
        ScaleBand(1e4, 1e6, 100),
        ScaleBand(1e6, 1e10, 10_000),
    )
    # A median anchor price outside this range matches no known price unit and triggers a warning.
    plausible_medians: tuple[float, float] = (30.0, 1e10)
    # Prices below this threshold, in pesos, are treated as placeholders.
    price_floor: float = 5.0
    # Minimum number of basket products with an observed price required to compute a store's basket.
    min_own_products: int = 20
    # Online and mislocated stores are never assigned a province, but their prices feed imputation unless this is set.
    drop_rejected_stores: bool = False
    # Redistribute the weights of provinces with no baskets. Otherwise those provinces lower the national value.
    rescale_weights: bool = False

    # Plausible store coordinates for the country and its capital.
    country: BoundingBox = BoundingBox(-55.0, -22.0, -73.0, -53.0)
    capital: BoundingBox = BoundingBox(-34.71, -34.53, -58.53, -58.34)

    # First month of the index. Changes are masked for the months when the store panel was still incomplete.
    base_month: str = "2023-05"
    masked_months: tuple[str, ...] = ("2023-05", "2023-06")
    # Base month of the published comparison charts.
    chart_base_month: str = "2024-03"


DEFAULT_METHOD = Method()
STRICT_METHOD = Method(drop_rejected_stores=True, rescale_weights=True)
