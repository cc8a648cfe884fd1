"""Walk-forward forecasts for pool players, with the model refitted daily on earlier days only.

Each start has several categorical attributes (`subjects`), such as the player, teams, opposing
starter and batting order. Each yields one feature: how far earlier starts in that category exceeded
the role's historical mean. Weights are fitted by ridge regression on all earlier starts. Features
and weights need only cumulative daily sums, so all days are fitted in one pass and each window
partition has at most one row per day.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    expr,
    lit,
    regexp_replace,
    when,
)

from slatecraft.functions import exprs
from slatecraft.functions.cells import parse_team_code, trim_whitespace
from slatecraft.models.forecasts import starts_with_matchup
from slatecraft.operators.groups import PRECEDING_ROWS_FRAME, window_spec_sql
from slatecraft.operators.seasons.starts import score_pitcher_starts
from slatecraft.session import ScratchSpace, write_and_reread

# Prior strength per subject: the number of starts at which its own history gets 50% weight.
_PRIOR_STARTS = {
    "player_id": "if(role = 'batter', 25, 5)",
    "team": "if(role = 'batter', 400, 40)",
    "opp": "if(role = 'batter', 400, 40)",
    "concat(opp, '/', starter_name)": "100",
    "if(bop BETWEEN 1 AND 9, string(int(bop)), NULL)": "100",
    "if(starter_hand IN ('L', 'R'), string(hand = starter_hand), NULL)": "100",
    "string(away)": "100",
}
_FEATURE_INDEXES = range(len(_PRIOR_STARTS))
# Subjects from this index on have at most nine values, so their daily sums are safe to broadcast.
_FIRST_CODED = 4
_RIDGE_PENALTY = 100.0
_DAY_KEYS = ["role", "game_date"]


def _normalize_pool_players(players: DataFrame) -> DataFrame:
    """Map the site's player pool columns to the game log schema. `@` marks the home team."""
    batter_columns = {
        "bop": F.col("batting_order"),
        "away": expr("int(contains(opposing_team, '@') IS TRUE)"),
        "starter_hand": F.col("opposing_pitcher_hand"),
        "starter_name": regexp_replace(
            trim_whitespace("opposing_pitcher"), r"\A(\S)\S* +", "$1."
        ),
    }
    return players.select(
        *"slate_id player_no role player_id team hand".split(),
        F.col("slate_date").alias("game_date"),
        parse_team_code("opposing_team").alias("opp"),
        *(
            when(F.col("role") == "batter", col).alias(name)
            for name, col in batter_columns.items()
        ),
    )


def _with_features(starts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Replace `subjects` with the role's historical `mean` and the feature array `x`.

    Subject histories are joined one at a time, so each start remains a single row.
    """
    subject_keys = ["role", "kind", "subject"]
    exploded = starts.selectExpr("*", "posexplode(subjects) AS (kind, subject)")
    exploded = exploded.filter("subject IS NOT NULL")
    window_sql = (
        f"OVER ({window_spec_sql(subject_keys, 'game_date')} {PRECEDING_ROWS_FRAME})"
    )
    histories = scratch.save(
        exploded.groupBy(*subject_keys, "game_date")
        .agg(*exprs("count(score) AS n", "sum(score) AS total"))
        .selectExpr(
            *subject_keys,
            "game_date",
            f"sum(n) {window_sql} n",
            f"sum(total) {window_sql} total",
        )
    )
    baseline_kind = len(_FEATURE_INDEXES)
    joined = starts
    for kind in reversed(range(baseline_kind + 1)):
        sum_columns = f"n AS n{kind}", f"total AS total{kind}"
        history = histories.filter(f"kind = {kind}").selectExpr(
            *_DAY_KEYS, "subject", *sum_columns
        )
        joined = joined.withColumn("subject", F.col("subjects")[kind]).join(
            broadcast(history) if kind >= _FIRST_CODED else history,
            [*_DAY_KEYS, "subject"],
            "left",
        )

    def stat_sql(name: str, kind: int) -> str:
        return f"coalesce(max({name}{kind}), 0)"

    mean = f"{stat_sql('total', baseline_kind)} / greatest({stat_sql('n', baseline_kind)}, 1)"
    features = ", ".join(
        f"({stat_sql('total', kind)} - {stat_sql('n', kind)} * {mean}) / ({stat_sql('n', kind)} + {prior})"
        for kind, prior in enumerate(_PRIOR_STARTS.values())
    )
    # The last join is on the player, so merging a start's multiple matchups needs no extra shuffle.
    return (
        joined.groupBy(*starts.drop("subjects").columns, "subject")
        .agg(*exprs(f"{mean} AS mean", f"array({features}) AS x"))
        .drop("subject")
    )


def _fit_daily_weights(features_df: DataFrame) -> DataFrame:
    """Fit `weights` per role and day by solving the normal equations over all earlier days."""
    n = len(_FEATURE_INDEXES)
    columns = [*(f"x[{j}]" for j in _FEATURE_INDEXES), "(score - mean)"]
    products = [f"x[{i}] * {column}" for i in _FEATURE_INDEXES for column in columns]
    sums = (
        f"sum(if(score IS NULL, 0, {product})) AS s{i}"
        for i, product in enumerate(products)
    )
    window_sql = (
        f"OVER ({window_spec_sql(['role'], 'game_date')} {PRECEDING_ROWS_FRAME})"
    )
    running_sums = exprs(
        *(f"coalesce(sum(s{i}) {window_sql}, 0)" for i in range(len(products)))
    )

    @arrow_udf("array<double>")
    def solve(equations: pa.Array) -> pa.Array:
        systems = equations.flatten().to_numpy().reshape(-1, n, n + 1)
        weights = np.linalg.solve(
            systems[..., :n] + _RIDGE_PENALTY * np.eye(n), systems[..., n:]
        )
        return pa.array(weights[..., 0].tolist(), pa.list_(pa.float64()))

    daily_sums = features_df.groupBy(*_DAY_KEYS).agg(*exprs(*sums))
    return daily_sums.select(*_DAY_KEYS, solve(array(*running_sums)).alias("weights"))


def forecast_pools(
    players: DataFrame,
    game_logs: DataFrame,
    team_logs: DataFrame,
    pitcher_logs: DataFrame,
    rosters: DataFrame,
) -> DataFrame:
    """Return a finite `forecast` of each player's points using games before the slate date.

    `players` holds pool rows with the columns from `slate_results` and `pool_matchups`. Their
    prices, projections and results are not used. Unknown subjects are treated as average, so
    players not matched to the logs are forecast from the remaining features. Forecasts are 0 for a
    role with no earlier games.
    """
    combined = starts_with_matchup(game_logs, team_logs, rosters).withColumn(
        "role", lit("batter")
    )
    pitcher_starts = score_pitcher_starts(pitcher_logs).withColumn(
        "role", lit("pitcher")
    )
    for df in (pitcher_starts, _normalize_pool_players(players)):
        combined = combined.unionByName(df, allowMissingColumns=True)
    starts = combined.filter("game_date IS NOT NULL").selectExpr(
        *_DAY_KEYS,
        *"slate_id player_no player_id season row_no".split(),
        "fantasy_score AS score",
        f"array({', '.join(_PRIOR_STARTS)}, 'everyone') AS subjects",
    )
    dot_product_sql = " + ".join(f"x[{i}] * weights[{i}]" for i in _FEATURE_INDEXES)
    with ScratchSpace(players.sparkSession) as scratch:
        features_df = scratch.save(_with_features(scratch.save(starts), scratch))
        pool_features = features_df.filter("slate_id IS NOT NULL")
        return write_and_reread(
            pool_features.join(
                scratch.save(_fit_daily_weights(features_df)), _DAY_KEYS
            ).selectExpr(
                "slate_id",
                "player_no",
                f"round(mean + {dot_product_sql}, 4) AS forecast",
            )
        )
