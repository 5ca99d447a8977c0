"""The settings of one lakehouse, read from a TOML file like ``settings.example.toml``."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from string import Template

from pyspark.sql import SparkSession

from farelake.schema import TRIP_COLUMNS
from farelake.sources.jdbc import DEFAULT_CONNECTIONS, JdbcTable


class SettingsError(ValueError):
    """Raised when the settings file has a missing or unknown setting."""


@dataclass(frozen=True)
class Folders:
    """Storage paths for each layer. ``runs`` stores the progress of named runs."""

    source: str
    bronze: str
    silver: str
    gold: str
    runs: str
    versioned_silver: bool = False


@dataclass(frozen=True)
class Files:
    """Read options for raw files; see :class:`farelake.plans.etl.Etl`."""

    columns: Sequence[str] = TRIP_COLUMNS
    match_by_name: bool = False
    own_columns: bool = False
    allow_empty: bool = False
    strict: bool = False


@dataclass(frozen=True)
class Catalog:
    """Catalog database and table names for Silver and Gold."""

    database: str = "taxi"
    silver_table: str = "silver_trips"
    gold_table: str = "daily_trip_summary"


@dataclass(frozen=True)
class Serving:
    """JDBC settings for the database table that Silver is published to.

    To keep credentials out of the settings file, ``${name}`` placeholders in ``url`` and
    ``properties`` are resolved from ``secret_file``, a JSON object as provided by a secret store.
    """

    url: str = field(repr=False)
    table: str
    properties: Mapping[str, object] = field(default_factory=dict, repr=False)
    secret_file: str | None = None
    connections: int = DEFAULT_CONNECTIONS

    def open(self, spark: SparkSession) -> JdbcTable:
        """Return the JDBC table with secrets substituted, without opening a connection."""
        secrets = (
            json.loads(Path(self.secret_file).read_bytes()) if self.secret_file else {}
        )

        def substitute_secrets(value: object) -> str:
            return Template(str(value)).safe_substitute(secrets)

        properties = {
            name: substitute_secrets(value) for name, value in self.properties.items()
        }
        return JdbcTable(
            spark,
            substitute_secrets(self.url),
            self.table,
            properties,
            self.connections,
        )


@dataclass(frozen=True)
class Settings:
    """Top-level configuration, with one attribute per TOML section."""

    folders: Folders
    files: Files
    catalog: Catalog
    serving: Serving


def load_settings(path: str | Path) -> Settings:
    """Load a settings file, raising :class:`SettingsError` for missing or unknown settings."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    section_types = {
        "folders": Folders,
        "files": Files,
        "catalog": Catalog,
        "serving": Serving,
    }
    if unknown := sorted(set(config) - set(section_types)):
        raise SettingsError(f"{path} has the unknown sections {unknown}")
    try:
        return Settings(
            **{name: cls(**config.get(name, {})) for name, cls in section_types.items()}
        )
    except TypeError as error:
        raise SettingsError(f"{path}: {error}") from error
