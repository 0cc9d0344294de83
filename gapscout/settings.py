"""User-configurable settings: category groups, score weights, clustering, staged columns and strict mode."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import Any, NamedTuple

from gapscout.schemas import (
    FEATURE_COLUMNS,
    LISTING_FIELDS,
    PRIMITIVE_TYPES,
    RATIO_COLUMNS,
    FieldType,
)

Groups = Mapping[str, Sequence[str]]
"""Mapping from each category group's slug to its labels."""

# Word separators that are replaced with an underscore in a slug, in order of replacement.
SLUG_SEPARATORS = (" & ", " ")


def key_groups_by_slug(
    label_lists: Iterable[Sequence[str]],
) -> dict[str, tuple[str, ...]]:
    """Key label lists by slug. Each needs its own mart, so it must be non-empty and have a unique slug."""
    groups: dict[str, tuple[str, ...]] = {}
    for labels in label_lists:
        if isinstance(labels, str) or not labels:
            raise ValueError(
                f"a category group must be a non-empty list of labels: {labels!r}"
            )
        slug = "_".join(labels).lower()
        for separator in SLUG_SEPARATORS:
            slug = slug.replace(separator, "_")
        if slug in groups:
            raise ValueError(
                f"{groups[slug]} and {tuple(labels)} share the slug {slug!r}"
            )
        groups[slug] = tuple(labels)
    return groups


# Category groups that get a mart unless overridden in the settings.
DEFAULT_GROUPS = key_groups_by_slug(
    [
        ("Restaurants", "Food"),
        ("Shopping",),
        ("Health & Medical",),
        ("Beauty & Spas",),
        ("Bars", "Nightlife"),
    ]
)
ANCHOR_QUANTILE = 0.95


class Weights(NamedTuple):
    """Score weights for similarity to the anchors, low per-capita supply and population."""

    similarity: float = 0.60
    scarcity: float = 0.25
    population: float = 0.15


@dataclass(frozen=True)
class Settings:
    """Settings for one run. ``strict`` fails a job on invalid input that would otherwise be quarantined.

    ``kept_columns`` maps the listing file fields to stage, in order, to their types.
    """

    groups: Groups = field(default_factory=DEFAULT_GROUPS.copy)
    anchor_quantile: float = ANCHOR_QUANTILE
    weights: Weights = Weights()
    cluster_features: Sequence[str] = RATIO_COLUMNS
    cluster_count: int = 5
    cluster_starts: int = 10
    seed: int = 42
    strict: bool = False
    kept_columns: Mapping[str, FieldType] = field(default_factory=LISTING_FIELDS.copy)

    def __post_init__(self) -> None:
        if not self.groups:
            raise ValueError("at least one category group is needed")
        if not 0 <= self.anchor_quantile <= 1:
            raise ValueError("anchor_quantile must lie between 0 and 1")
        if min(self.weights) < 0:
            raise ValueError("weights must not be negative")
        if min(self.cluster_count, self.cluster_starts) < 1:
            raise ValueError("cluster_count and cluster_starts must be positive")
        if not self.cluster_features or not set(self.cluster_features) <= set(
            FEATURE_COLUMNS
        ):
            raise ValueError(f"cluster_features must be some of {FEATURE_COLUMNS}")
        _validate_fields(self.kept_columns)
        _validate_fields(LISTING_FIELDS | self.further_columns)
        if any(
            self.kept_columns.get(name, dtype) != dtype
            for name, dtype in LISTING_FIELDS.items()
        ):
            raise ValueError(
                f"kept_columns cannot change the types of {LISTING_FIELDS}"
            )

    @property
    def further_columns(self) -> dict[str, FieldType]:
        """Passthrough columns: entries of ``kept_columns`` that no job requires and that are staged as is."""
        return {
            name: dtype
            for name, dtype in self.kept_columns.items()
            if name not in LISTING_FIELDS
        }

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from parsed configuration, in which ``groups`` is a list of label lists."""
        config = dict(config)
        if unknown_keys := config.keys() - {setting.name for setting in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        if "groups" in config:
            config["groups"] = key_groups_by_slug(config["groups"])
        if "weights" in config:
            config["weights"] = Weights(**config["weights"])
        return cls(**config)


def _validate_fields(schema: Mapping[str, FieldType]) -> None:
    if not schema or len(
        {name.lower() for name in schema if name.isidentifier()}
    ) < len(schema):
        raise ValueError(
            f"kept_columns needs plain names that differ by more than their case: {list(schema)}"
        )
    for name, dtype in schema.items():
        if isinstance(dtype, Mapping):
            _validate_fields(dtype)
        elif dtype not in PRIMITIVE_TYPES:
            raise ValueError(
                f"kept_columns: {name} must be one of {PRIMITIVE_TYPES} or a table of fields"
            )


DEFAULT_SETTINGS = Settings()
