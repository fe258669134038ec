"""Job settings: quality rules, grid size, storage roots and the position API."""

from __future__ import annotations

import posixpath
import tomllib
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from urllib.parse import urlparse

# Side length of a zone in degrees, about one kilometre.
GRID_SIZE = 0.01


@dataclass(frozen=True)
class ServiceAreaBounds:
    """Bounding box of the fleet's service area, in degrees. Bounds are inclusive."""

    lat_min: float = -20.05
    lat_max: float = -19.75
    lon_min: float = -44.05
    lon_max: float = -43.85

    def __post_init__(self) -> None:
        if not (self.lat_min <= self.lat_max and self.lon_min <= self.lon_max):
            raise ValueError(f"{self} encloses nothing")

    def widened(self, margin: float) -> ServiceAreaBounds:
        """Return the bounding box expanded by ``margin`` degrees on each side."""
        bounds = (
            self.lat_min - margin,
            self.lat_max + margin,
            self.lon_min - margin,
            self.lon_max + margin,
        )
        # Without rounding, -43.85 + 0.05 is slightly below -43.8 and would exclude a position on that boundary.
        return ServiceAreaBounds(*(round(bound, 9) for bound in bounds))


@dataclass(frozen=True)
class QualityRules:
    """Validation rules: a position must be within the bounding box and not exceed ``max_speed`` km/h."""

    box: ServiceAreaBounds = ServiceAreaBounds()
    max_speed: float = 100.0


DEFAULT_RULES = QualityRules()


@dataclass(frozen=True)
class StorageRoots:
    """Root paths for the tables of each layer."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"

    def under(self, base: str) -> StorageRoots:
        """Resolve relative roots against ``base``, leaving absolute paths and URLs unchanged."""
        roots = (self.bronze, self.silver, self.gold)
        return StorageRoots(
            *(
                root if urlparse(root).scheme else posixpath.join(base, root)
                for root in roots
            )
        )


@dataclass(frozen=True)
class ApiSettings:
    """Endpoint, pagination, timeout, retry and concurrency settings for the position API."""

    url: str
    resource_id: str
    page_size: int = 1000
    timeout_s: float = 30.0
    attempts: int = 3
    retry_pause_s: float = 1.0
    connections: int = 8


@dataclass(frozen=True)
class Settings:
    """Complete job configuration for one environment."""

    storage: StorageRoots
    rules: QualityRules = DEFAULT_RULES
    grid_size: float = GRID_SIZE
    api: ApiSettings | None = None

    def __post_init__(self) -> None:
        if not self.grid_size > 0:
            raise ValueError(f"grid_size must be positive, not {self.grid_size}")


def load_settings(
    environment: str, config_file: str | None = None, base: str = "data"
) -> Settings:
    """Read one environment's settings from a TOML file, by default the packaged ``settings.toml``."""
    source = (
        Path(config_file)
        if config_file
        else resources.files(__package__) / "settings.toml"
    )
    config = tomllib.loads(source.read_text(encoding="utf-8"))
    storage = config.get("storage", {})
    if environment not in storage:
        raise ValueError(
            f"unknown environment {environment!r}; the settings name {sorted(storage)}"
        )
    silver = config.get("silver", {})
    return Settings(
        storage=StorageRoots(**storage[environment]).under(base),
        rules=QualityRules(
            **{**silver, "box": ServiceAreaBounds(**silver.get("box", {}))}
        ),
        api=ApiSettings(**config["api"]) if "api" in config else None,
        **config.get("gold", {}),
    )
