"""Jobs that extract, impute, store, apply and validate park factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewise.cluster import checkpoint_reliably, run_concurrently
from platewise.functions.numbers import all_not_null
from platewise.operators import parks
from platewise.operators.counters import EPSILON
from platewise.operators.features import LONG_WINDOW, after_warm_up
from platewise.operators.grouping import aggregate
from platewise.operators.rolling import with_trailing_totals
from platewise.schemas import PITCH_KEY
from platewise.sources import park_json
from platewise.workspace import Source, Workspace


def _load_park_records(workspace: Workspace) -> DataFrame:
    pages = workspace.read("park_pages")
    clubs = workspace.read("club_names")
    return checkpoint_reliably(
        parks.extract_records(pages, clubs, workspace.config.park_corrections)
    )


def _report_unparsed_pages(workspace: Workspace, records: DataFrame) -> None:
    workspace.report(
        "unread_park_pages",
        parks.find_pages_without_records(workspace.read("park_pages"), records),
    )


def extract_park_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Parse park records from the stored leaderboard pages and report pages that yield no records.

    Returns one row per record, numbered in page order, with the configured corrections applied. Clubs missing from
    the club list are assigned the team code INVESTIGATE.
    """
    workspace = Workspace(spark, source)
    records = _load_park_records(workspace)
    _report_unparsed_pages(workspace, records)
    return records


def build_park_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Build the park factor table from the stored pages, write it as nested JSON and report coverage gaps.

    Returns one row per team, stat and season with a parseable page. Teams missing from a page get a neutral factor
    and are flagged as ``imputed``. Seasons without a parseable page are reported and excluded.
    """
    workspace = Workspace(spark, source)
    records = _load_park_records(workspace)
    factors = checkpoint_reliably(
        parks.build_imputed_factors(records, workspace.read("club_names"))
    )
    findings = parks.check_factor_coverage(
        records, factors, workspace.config.park_seasons
    )
    run_concurrently(
        spark,
        lambda: park_json.write_factors(factors, workspace.output_path("park_factors")),
        lambda: workspace.report("park_coverage", findings),
        lambda: _report_unparsed_pages(workspace, records),
    )
    return factors


def audit_park_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Audit the coverage of the scraped factors: team count, unknown clubs and missing seasons.

    ``finding`` identifies the check. ``amount`` is the number of teams, or the number of seasons present for a team.
    """
    workspace = Workspace(spark, source)
    records = _load_park_records(workspace)
    factors = parks.build_imputed_factors(records, workspace.read("club_names"))
    return parks.check_factor_coverage(records, factors, workspace.config.park_seasons)


def scan_park_json(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten all editions of the nested factor file into a long-format table and flag the current edition.

    Missing factors are not imputed. Editions with malformed JSON or an unexpected schema produce no rows.
    """
    editions = Workspace(spark, source).park_editions()
    latest_edition = editions.agg(F.max("edition")).scalar()
    return park_json.unnest_editions(editions).withColumn(
        "is_current", col("edition") == latest_edition
    )


def merge_park_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert newly scraped factors into the current factors and write the result as the next edition.

    Returns one row per team, stat and season, marked as added, changed or kept so the new edition can be reviewed.
    """
    workspace = Workspace(spark, source)
    scraped = parks.build_imputed_factors(
        _load_park_records(workspace), workspace.read("club_names")
    )
    merged = checkpoint_reliably(
        parks.upsert_factors(workspace.park_factors(), scraped)
    )
    park_json.write_factors(merged, workspace.output_path("park_factors"))
    return merged


def lookup_park_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Join the five park factors to each appearance. Rows with missing factors are quarantined and reported.

    Factors come from the current edition, keyed by home team and season. Missing factors never default to 100.
    """
    workspace = Workspace(spark, source)
    enriched = parks.with_park_factors(
        workspace.appearances, parks.build_park_lookup(workspace.park_factors())
    )
    has_factors = all_not_null(parks.PARK_FEATURES)
    unmatched = enriched.filter(f"NOT {has_factors}").selectExpr(
        *workspace.appearances.columns, "'no_park_factors' AS reason"
    )
    quarantined = workspace.quarantine("without_park_factors").replace(unmatched).read()
    workspace.report(
        "parks_without_factors",
        aggregate(quarantined, ["home_team", "game_year"], row_count="count(*)"),
    )
    return enriched.filter(has_factors).select(
        *PITCH_KEY, "home_team", "game_year", *parks.PARK_FEATURES
    )


def park_factor_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare published factors with those observed in each team's home and away games for the season.

    Returns one row per team, season and stat. A persistent discrepancy suggests an incorrect or misattributed factor.
    """
    workspace = Workspace(spark, source)
    published = workspace.park_factors().withColumnsRenamed(
        {"season": "game_year", "factor": "published_factor"}
    )
    return parks.compute_observed_factors(workspace.appearances).join(
        published, ["team", "game_year", "stat"], "left"
    )


def park_adjusted_hits(
    spark: SparkSession, source: Source, days: int = LONG_WINDOW
) -> DataFrame:
    """Compute each batter's park-adjusted hits over the ``days`` days before each game date.

    Each hit is weighted by 100 divided by the park factor for its hit type. If any hit factor for a park is missing
    or non-positive, appearances there count only toward ``unrated_pa``.
    """
    workspace = Workspace(spark, source)
    training_range = workspace.config.training_range
    daily = parks.aggregate_daily_neutral_hits(
        workspace.appearances, parks.build_park_lookup(workspace.park_factors())
    )
    counters = ["rated_pa", "unrated_pa", "hits"]
    totals = with_trailing_totals(
        daily, ["batter"], {days: [*counters, "neutral_sum"]}, training_range
    )
    return after_warm_up(totals, training_range, days).selectExpr(
        "batter",
        "game_date",
        *(f"{name}_{days} AS {name}" for name in counters),
        f"neutral_sum_{days} AS neutral_hits",
        f"neutral_sum_{days} / (rated_pa_{days} + {EPSILON}D) AS neutral_rate",
    )
