"""TOML configuration for the CLI: data locations and settings."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from gapscout.folders import Folder
from gapscout.settings import Settings


@dataclass(frozen=True)
class Config:
    """The tables ``[folders]`` and ``[settings]`` of a file such as ``flow.example.toml``."""

    folders: Mapping[str, str]
    settings: Settings

    @classmethod
    def load(cls, path: str) -> Config:
        """Load a local TOML file, rejecting unknown keys instead of silently ignoring them."""
        raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_keys := raw_config.keys() - {"folders", "settings"}:
            raise ValueError(
                f"{path} has unknown entries: {', '.join(sorted(unknown_keys))}"
            )
        return cls(
            raw_config.get("folders", {}),
            Settings.from_mapping(raw_config.get("settings", {})),
        )

    def folder(self, spark: SparkSession, name: str) -> Folder:
        """Return a required folder, raising ``ValueError`` if it is not configured."""
        if not self.folders.get(name):
            raise ValueError(f"the configuration needs {name} under [folders]")
        return Folder(spark, self.folders[name])
