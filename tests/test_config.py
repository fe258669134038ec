import pytest

from fleetlake.config import (
    DEFAULT_RULES,
    GRID_SIZE,
    ServiceAreaBounds,
    Settings,
    StorageRoots,
    load_settings,
)


@pytest.mark.parametrize("environment", ["dev", "stg", "prod"])
def test_packaged_settings_use_default_rules(environment):
    settings = load_settings(environment, base="/lake")
    assert settings.storage.silver == f"/lake/{environment}/silver"
    assert (settings.rules, settings.grid_size, settings.api) == (
        DEFAULT_RULES,
        GRID_SIZE,
        None,
    )


def test_custom_settings_override_defaults(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text("""
        storage.prod = {bronze = "s3a://bucket/bronze", silver = "/mnt/silver", gold = "gold"}
        silver = {max_speed = 80.0, box.lat_min = -21.0}
        gold.grid_size = 0.02
        api = {url = "https://data.example.org/search", resource_id = "buses"}
        """)
    settings = load_settings("prod", str(config_path), base="/lake")
    assert settings.storage == StorageRoots(
        "s3a://bucket/bronze", "/mnt/silver", "/lake/gold"
    )
    assert (settings.rules.max_speed, settings.rules.box) == (
        80.0,
        ServiceAreaBounds(lat_min=-21.0),
    )
    assert (settings.grid_size, settings.api.page_size) == (0.02, 1000)


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="unknown environment"):
        load_settings("qa")
    with pytest.raises(ValueError, match="encloses nothing"):
        ServiceAreaBounds(lat_min=0.0)
    with pytest.raises(ValueError, match="must be positive"):
        Settings(StorageRoots(), grid_size=0.0)
