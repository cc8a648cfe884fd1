"""Queries on the crawled statistics sites."""

from pyspark.sql import DataFrame, SparkSession

from slatecraft.plans import season_table
from slatecraft.session import new_work_folder
from slatecraft.sources import season_pages
from slatecraft.sources.tables import read_table


def _read_season_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "season_pages")


def team_link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct teams from each site's index, in page order."""
    return season_pages.extract_team_links(_read_season_pages(spark, data_dir))


def team_season_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each team's roster URL by following links from the team index."""
    return season_table.resolve_team_season_links(_read_season_pages(spark, data_dir))


def roster_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all non-pitcher links from the roster pages, including those without a player ID."""
    return season_pages.roster_links(_read_season_pages(spark, data_dir))


def roster_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batters from all roster pages, with player ID and handedness."""
    return season_table.load_rosters(
        _read_season_pages(spark, data_dir), new_work_folder(spark, "rosters")
    )


def game_log_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed game rows from all player log pages."""
    return season_table.load_player_games(
        _read_season_pages(spark, data_dir), new_work_folder(spark, "logs")
    )


def team_log_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract games and their opposing starters from all team log pages."""
    return season_pages.team_games(_read_season_pages(spark, data_dir))


def unfetched_season_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs required by the season table that are missing from the crawl."""
    return season_table.find_unfetched_pages(_read_season_pages(spark, data_dir))


def season_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the season table, then read it back."""
    return season_table.build_season_table(
        _read_season_pages(spark, data_dir), new_work_folder(spark, "season")
    )


def season_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of the stored season table."""
    return season_table.preview_season_table(season_table_build(spark, data_dir))


def season_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit game coverage for every rostered batter, including IDs with a period or apostrophe."""
    return season_table.audit_season_table(
        _read_season_pages(spark, data_dir), new_work_folder(spark, "audit")
    )
