"""Tables maintained by incremental batch upserts.

Every merge is idempotent and commutative: batches may arrive in any order, and an interrupted
batch can safely be replayed after a failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    max_by,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
)

from slatecraft.functions.games import is_start
from slatecraft.functions.paths import extract_year_month
from slatecraft.operators.groups import join_lookup
from slatecraft.operators.seasons.starts import GAME_KEYS, score_games
from slatecraft.plans.loading import load_saves
from slatecraft.sources import projections
from slatecraft.sources.stored import ParquetTable


def split_by_time(
    df: DataFrame, timestamp_col: str, n_batches: int = 3
) -> list[DataFrame]:
    """Split `df` by timestamp into batches of roughly equal size, oldest batch first."""
    micros = unix_micros(timestamp_col)
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        df.select(percentile_approx(micros, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batches = []
    for boundary in boundaries or []:
        in_batch = col(timestamp_col) <= timestamp_micros(lit(boundary))
        batches.append(df.filter(in_batch))
        df = df.filter(~in_batch)
    return [*batches, df]


class StartsTable:
    """Scored starts, partitioned by season and upserted from new, late and corrected log rows.

    A history table keeps every version seen and is used to recompute the games in each batch.
    A game that is no longer a start remains as a tombstone, which `read` filters out.
    """

    _FACTS = ["team", "date_text", "fantasy_score", "is_start"]

    def __init__(self, spark: SparkSession, output_dir: str):
        game_schema = """player_id string, season int, row_no int, team string, date_text string,
            fantasy_score double, is_start boolean"""
        history_schema = f"{game_schema}, fetched_at timestamp"
        merged_schema = f"{game_schema}, first_fetched_at timestamp, fetched_at timestamp, n_versions bigint"
        self._versions = ParquetTable(
            spark, f"{output_dir}/start_versions", history_schema, ["season"]
        )
        self._games = ParquetTable(
            spark, f"{output_dir}/starts", merged_schema, ["season"]
        )

    def apply(self, game_logs: DataFrame) -> None:
        """Upsert a batch of raw log rows, rewriting only the seasons present in the batch."""
        version_keys = [*GAME_KEYS, "fetched_at"]
        seasons = set(game_logs.agg(collect_set("season")).first()[0])
        scored = score_games(game_logs).withColumn("is_start", is_start("inngs"))
        incoming = scored.select(*version_keys, *self._FACTS).distinct()
        self._versions.append(
            incoming.join(self._versions.read(seasons), version_keys, "left_anti")
        )

        # Fully rebuild any season partition that is new or was lost in an interrupted overwrite.
        existing_seasons = {
            season for season in seasons if self._games.has_data([season])
        }
        batch_keys = game_logs.select(*GAME_KEYS).distinct()
        affected_versions = self._versions.read(existing_seasons).join(
            batch_keys, GAME_KEYS, "left_semi"
        )
        merged = self._settle(
            affected_versions.unionByName(
                self._versions.read(seasons - existing_seasons)
            )
        )
        unchanged = self._games.read(existing_seasons).join(
            batch_keys, GAME_KEYS, "left_anti"
        )
        self._games.replace_partitions(unchanged.unionByName(merged), rebalance=False)

    def _settle(self, versions: DataFrame) -> DataFrame:
        games = versions.groupBy(*GAME_KEYS).agg(
            max_by(struct(*self._FACTS), "fetched_at").alias("latest"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("fetched_at"),
            count("*").alias("n_versions"),
        )
        return games.selectExpr("* EXCEPT (latest)", "latest.*")

    def read(self) -> DataFrame:
        """Return the current starts."""
        return self._games.read().filter("is_start").drop("is_start")


class ProjectionTable:
    """Every player ever listed on a projection page, partitioned by slate month.

    A history table keeps every observation so that a month partition can be rebuilt.
    """

    _PLAYER = ["path", "team", "name", "month"]
    _FACTS = ["position", "salary", "proj_points"]

    def __init__(self, spark: SparkSession, output_dir: str):
        player_schema = """path string, team string, name string, position string, salary decimal(18,2),
            proj_points double, first_saved_at timestamp, last_saved_at timestamp"""
        history_schema = f"{player_schema}, row_no int, month int"
        merged_schema = f"{player_schema}, is_listed boolean, month int"
        self._output = output_dir
        self._sightings = ParquetTable(
            spark, f"{output_dir}/sightings", history_schema, ["month"]
        )
        self._table = ParquetTable(
            spark, f"{output_dir}/projections", merged_schema, ["month"]
        )

    def apply(self, pages: DataFrame) -> None:
        """Upsert a batch of page snapshots and quarantine the invalid ones."""
        field_names = ["team", "name", *self._FACTS]
        snapshots = projections.deduplicate_snapshots(
            projections.get_projection_snapshots(pages)
        )
        parsed = projections.filter_valid_snapshots(
            load_saves(snapshots, self._output, field_names)
        )
        parsed = parsed.withColumn("month", extract_year_month("folder"))
        fields = projections.get_fields_by_name(field_names)
        # An empty snapshot emits a null-name placeholder so earlier players still become unlisted.
        empty_snapshots = parsed.filter("size(cells['Name']) = 0").select(
            "path", "saved_at", "month"
        )
        player_rows = projections.build_typed_rows(parsed, fields).unionByName(
            empty_snapshots, allowMissingColumns=True
        )
        observations = player_rows.selectExpr(
            *self._PLAYER,
            *self._FACTS,
            "saved_at AS first_saved_at",
            "saved_at AS last_saved_at",
            "row_no",
        )
        self._sightings.append(observations.hint("rebalance", "month"))

        # Fully rebuild any month partition that is new or was lost in an interrupted overwrite.
        months = set(parsed.agg(collect_set("month")).first()[0])
        existing_months = {month for month in months if self._table.has_data([month])}
        incoming = observations.filter(col("month").isin(list(existing_months)))
        updates = incoming.unionByName(self._sightings.read(months - existing_months))
        self._table.replace_partitions(
            self._combine(self._table.read(existing_months), updates)
        )

    def _combine(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        recency = expr("struct(last_saved_at, -row_no)")
        players = (
            existing.unionByName(updates, allowMissingColumns=True)
            .groupBy(*self._PLAYER)
            .agg(
                max_by(struct(*self._FACTS), recency).alias("latest"),
                F.min("first_saved_at").alias("first_saved_at"),
                F.max("last_saved_at").alias("last_saved_at"),
            )
        )
        page_timestamps = players.groupBy("path").agg(
            F.max("last_saved_at").alias("page_saved_at")
        )
        return join_lookup(players, page_timestamps, ["path"]).selectExpr(
            "*", "latest.*", "last_saved_at = page_saved_at AS is_listed"
        )

    def read(self) -> DataFrame:
        """Return all players with their latest values and whether their page still lists them."""
        return self._table.read().filter("name IS NOT NULL").drop("month")
