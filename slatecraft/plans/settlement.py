"""Compute and store slate results after the games are played."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slatecraft.operators.results import slate_results
from slatecraft.sources.stored import ParquetTable


def settle_slates(
    slates: DataFrame,
    pool: DataFrame,
    rosters: DataFrame,
    game_logs: DataFrame,
    pitcher_logs: DataFrame,
    output_dir: str,
    dates: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Overwrite the `slate_results` partitions for `dates` (default: all) and read them back."""
    if dates is not None:
        slates = slates.filter(col("slate_date").isin(list(dates)))
    results = slate_results(slates, pool, rosters, game_logs, pitcher_logs)
    path = f"{output_dir}/slate_results"
    table = ParquetTable(
        slates.sparkSession, path, results.schema, ["slate_date", "site"]
    )
    table.replace_partitions(results, scope=dates)
    return table.read(dates)
