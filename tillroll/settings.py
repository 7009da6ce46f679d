"""Job settings and their defaults, with optional overrides from a TOML file."""

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path


@dataclass(frozen=True)
class AssociationRuleSettings:
    """Support, confidence and basket size thresholds for association rule mining."""

    min_support: float = 0.01
    min_confidence: float = 0.3
    min_basket_size: int = 2


@dataclass(frozen=True)
class ForecastSettings:
    """Number of products to forecast, forecast horizon and safety stock service level."""

    top_products: int = 50
    horizon_days: int = 30
    service_level: float = 0.95


@dataclass(frozen=True)
class ClusteringSettings:
    """Hyperparameters for customer clustering."""

    clusters: int = 5
    max_iterations: int = 20
    seed: int = 42


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds that trigger alerts."""

    high_demand_multiple: float = 2.5
    hourly_sell_rate: float = 100
    stock_out_hours: float = 24
    low_stock_share: float = 0.3
    price_spike_multiple: float = 1.5
    purchase_multiple: float = 5
    hourly_purchases: int = 50
    hourly_spend: float = 10000
    return_rate: float = 0.2


@dataclass(frozen=True)
class Settings:
    """Top-level settings. Each field maps to a section of the TOML file."""

    rules: AssociationRuleSettings = AssociationRuleSettings()
    forecast: ForecastSettings = ForecastSettings()
    clustering: ClusteringSettings = ClusteringSettings()
    alerts: AlertThresholds = AlertThresholds()

    @classmethod
    def from_file(cls, path: str | Path) -> "Settings":
        """Load overrides from a TOML file, rejecting unknown sections and keys to catch typos."""
        section_types = {section.name: section.type for section in fields(cls)}
        sections = {}
        for name, values in tomllib.loads(
            Path(path).read_text(encoding="utf-8")
        ).items():
            if name not in section_types:
                raise ValueError(f"Unknown settings section [{name}] in {path}")
            unknown_keys = set(values) - {
                field.name for field in fields(section_types[name])
            }
            if unknown_keys:
                raise ValueError(
                    f"Unknown settings {sorted(unknown_keys)} in [{name}] of {path}"
                )
            sections[name] = section_types[name](**values)
        return cls(**sections)
