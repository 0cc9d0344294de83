"""The batch pipeline's stages. Each reads staged tables or raw input and overwrites its output table."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gapscout.cleaning.cities import count_votes, count_votes_in_files, elect_cities
from gapscout.cleaning.listings import (
    clean,
    find_missing_review_counts,
    filter_valid_listings,
    with_area_profile,
)
from gapscout.cleaning.profiles import HAS_SHARES, build_area_profiles, unknown_brackets
from gapscout.folders import Folder
from gapscout.operators.scaling import FeatureScaler
from gapscout.runtime import materialize, get_observed_counts, store
from gapscout.schemas import AREA_KEYS, FEATURE_COLUMNS
from gapscout.scoring.groups import validate_catalog, iter_group_batches
from gapscout.scoring.market import build_market_from_joined, build_market_from_raw
from gapscout.scoring.model import OpportunityModel
from gapscout.segments.clustering import SegmentModel
from gapscout.settings import DEFAULT_SETTINGS, Settings
from gapscout.sources.income_files import decode_income_lines, get_rejected_input
from gapscout.sources.listing_files import decode_listing_lines
from gapscout.sources.marts import MartStore
from gapscout.sources.quarantine import Quarantine, reject
from gapscout.sources.raw_files import bad_lines, filter_valid_records, read_lines
from gapscout.sources.tables import Table

log = logging.getLogger(__name__)


class Stages:
    """A pipeline's tables and the steps that build them. Marts are also copied to ``exports``, if given."""

    def __init__(
        self,
        staging: Folder,
        marts: Folder,
        settings: Settings = DEFAULT_SETTINGS,
        exports: Folder | None = None,
    ) -> None:
        self.staging = staging
        self.exports = exports
        self.settings = settings
        self.quarantine = Quarantine(staging / "rejected", settings.strict)
        self.city_map = Table(staging / "city_map")
        self.listings = Table(staging / "listings")
        self.profiles = Table(staging / "profiles")
        self.joined = Table(staging / "joined")
        self.clusters = Table(staging / "clusters")
        self.marts = MartStore(marts)
        self._scaling: FeatureScaler | None = None

    def tables(self) -> dict[str, Table | MartStore]:
        """Return each stage's output table, keyed by stage name."""
        return {
            "city_map": self.city_map,
            "listings": self.listings,
            "profiles": self.profiles,
            "joined": self.joined,
            "clusters": self.clusters,
            "marts": self.marts,
        }

    def decode_listing_files(self, source: Folder) -> DataFrame:
        """Parse JSON Lines files once and return the valid records with their source positions.

        Any of the ``kept_columns`` that is null in every valid record is reported, since its name is likely mistyped.
        """
        observation = Observation()
        is_valid = F.col("verdict") == "good"
        count_aggs = (
            F.count_if(is_valid & F.isnotnull(path)).alias(name)
            for name, path in self._kept()
        )
        lines = decode_listing_lines(read_lines(source), self.settings.further_columns)
        decoded = store(lines.observe(observation, *count_aggs), "decoded-listings")
        self.quarantine.set_aside(bad_listing_lines=bad_lines(decoded))
        non_null_counts = get_observed_counts(observation)
        if missing_columns := [
            name for name in self.settings.kept_columns if not non_null_counts[name]
        ]:
            reject(
                f"no good listing line has the kept columns {', '.join(missing_columns)}",
                self.settings.strict,
            )
        return filter_valid_records(decoded)

    def decode_income_files(self, source: Folder) -> DataFrame:
        """Parse CSV files once and return the valid records."""
        decoded = store(decode_income_lines(source), "decoded-income")
        self.quarantine.set_aside(**get_rejected_input(decoded))
        return filter_valid_records(decoded)

    def build_city_map(self, raw_listings: DataFrame) -> None:
        """Stage the most frequent city name for each postal code."""
        count_votes_fn = (
            count_votes_in_files if _is_file_source(raw_listings) else count_votes
        )
        self.city_map.replace(elect_cities(count_votes_fn(raw_listings)))

    def build_listings(self, raw_listings: DataFrame) -> None:
        """Stage the cleaned listings, with cities from the city map. File input is projected to ``kept_columns``."""

        def build() -> None:
            listings = clean(raw_listings, self.city_map.read())
            self.listings.replace(
                listings.select(*dict(self._kept()).values())
                if _is_file_source(listings)
                else listings
            )

        self.quarantine.guard(
            build, null_review_counts=find_missing_review_counts(raw_listings)
        )

    def build_profiles(self, raw_income: DataFrame) -> None:
        """Stage the area profiles and log the number of income records used."""

        def build() -> None:
            self.profiles.replace(
                build_area_profiles(raw_income, observation := Observation())
            )
            log.info(
                "area profiles were made of %d income records",
                get_observed_counts(observation)["records"],
            )

        self.quarantine.guard(build, unknown_brackets=unknown_brackets(raw_income))

    def build_joined(self) -> None:
        """Join the staged listings to their area profiles and stage the result."""
        self.joined.replace(
            with_area_profile(self.listings.read(), self.profiles.read())
        )

    def build_clusters(self) -> None:
        """Cluster the distinct areas in the joined table and stage each with its segment."""
        distinct_areas = (
            self.joined.read().select("city", "state", "postal_code").distinct()
        )
        area_features = materialize(
            distinct_areas.join(self.profiles.read(), list(AREA_KEYS)).select(
                *distinct_areas.columns, *FEATURE_COLUMNS
            )
        )
        valid_areas = area_features.filter(HAS_SHARES)

        def build() -> None:
            self._scaling = FeatureScaler.fit(valid_areas, FEATURE_COLUMNS)
            labelled = SegmentModel.fit(
                valid_areas, self.settings, self._scaling
            ).label(valid_areas)
            self.clusters.replace(labelled.drop("squared_distance"))

        self.quarantine.guard(
            build, areas_without_returns=area_features.filter(f"NOT ({HAS_SHARES})")
        )

    def build_marts(self, keep_other_groups: bool = False) -> None:
        """Publish the configured groups' marts, replacing all existing marts unless ``keep_other_groups`` is set."""
        market = build_market_from_joined(
            self.joined.read(), self.clusters.read(), self.settings.groups
        )
        publish = self.marts.republish if keep_other_groups else self.marts.publish
        publish(
            OpportunityModel.of(market, self.settings, scaling=self._scaling).mart(),
            market.groups,
        )
        if self.exports:
            self.marts.export(self.exports, market.groups)

    def build_catalog_marts(self, catalog: DataFrame, raw_listings: DataFrame) -> None:
        """Publish unclustered marts for a catalog's valid groups and quarantine the invalid groups.

        Only the city map and the profiles need to be staged first.
        """
        validated_catalog = materialize(
            validate_catalog(catalog, filter_valid_listings(raw_listings))
        )

        def build() -> None:
            markets = [
                build_market_from_raw(
                    raw_listings, self.profiles.read(), groups, self.city_map.read()
                )
                for groups in iter_group_batches(
                    validated_catalog.filter("status = 'ok'")
                )
            ]
            marts = (
                OpportunityModel.of(market, self.settings).mart() for market in markets
            )
            self.marts.publish(
                reduce(DataFrame.union, marts),
                [slug for market in markets for slug in market.groups],
            )

        self.quarantine.guard(
            build, unusable_groups=validated_catalog.filter("status != 'ok'")
        )

    def _kept(self) -> list[tuple[str, str]]:
        """Return the name of each of the ``kept_columns`` and its field path in a decoded record."""
        extra_columns = self.settings.further_columns
        return [
            (name, f"further.`{name}`" if name in extra_columns else name)
            for name in self.settings.kept_columns
        ]


def _is_file_source(listings: DataFrame) -> bool:
    """Check whether listings came from files, which are ordered by file and position instead of ``src_order``."""
    return "src_order" not in listings.columns
