"""Forecast the outcome of each start using only pregame information."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, lit

from slatecraft.functions import exprs
from slatecraft.operators.groups import (
    PRECEDING_ROWS_FRAME,
    PrecedingSum,
    first_per_group,
    join_lookup,
    window_spec_sql,
    with_preceding,
)
from slatecraft.operators.seasons.starts import (
    GAME_KEYS,
    TEAM_DAY_KEYS,
    get_opposing_starters,
    score_batter_starts,
    with_hand,
)
from slatecraft.session import checkpoint, checkpoint_and_measure

TRAINING_SEASON = 2015

# Prior strength per entity: the number of starts at which its own history gets 50% weight.
_PRIOR_STARTS = {"player_id": 25, "starter": 100}
# Outcome columns used to build historical features.
_OUTCOMES = ("fantasy_score", "hr")
_CONTEXT_EXPRS = (
    "away",
    "season * 1000L + coalesce(dayofyear(game_date), 0) AS day",
    "concat(opp, '/', starter_name) AS starter",
    "if(bop BETWEEN 1 AND 9, bop - 5, 0) AS place",
    "if(starter_hand IN ('L', 'R'), if(hand = starter_hand, -1, 1), 0) AS platoon",
)


def starts_with_matchup(
    game_logs: DataFrame, team_logs: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Return one row per scored start with batter handedness and the opposing starter, if known."""
    starters = get_opposing_starters(team_logs).filter("date_text IS NOT NULL")
    return join_lookup(
        with_hand(score_batter_starts(game_logs), rosters),
        first_per_group(starters, TEAM_DAY_KEYS, "team_row_no"),
        TEAM_DAY_KEYS,
        "left",
    )


def _compute_historical_effects(
    starts: DataFrame, entity_col: str, means: dict[str, float]
) -> DataFrame:
    """Return the mean deviation from `means` on earlier days, shrunk towards 0, per entity and day.

    Starts are aggregated by day first, so each window partition has at most one row per day.
    """
    filter_sql = "FILTER (WHERE game_date IS NOT NULL AND fantasy_score IS NOT NULL)"
    deviations = (
        f"sum({name} - {means[name] or 0:.9f}D) {filter_sql} AS {name}"
        for name in _OUTCOMES
    )
    daily_sums = starts.groupBy(entity_col, "day").agg(
        *exprs(f"count(*) {filter_sql} AS n", *deviations)
    )
    window_sql = f"OVER ({window_spec_sql([entity_col], 'day')} {PRECEDING_ROWS_FRAME})"
    denominator = f"(sum(n) {window_sql} + {_PRIOR_STARTS[entity_col]})"
    return daily_sums.selectExpr(
        entity_col,
        "day",
        *(
            f"sum({o}) {window_sql} / {denominator} AS {entity_col}_{o}"
            for o in _OUTCOMES
        ),
    )


def _with_features(starts: DataFrame, training_season: int) -> DataFrame:
    """Add a `features` array. Rows with null outcomes get features but do not affect other rows."""
    starts, means = checkpoint_and_measure(
        starts,
        *(
            f"avg(if(season = {training_season:d}, {name}, NULL)) AS {name}"
            for name in _OUTCOMES
        ),
    )
    joined = starts
    features = ["double(away)", "place", "platoon"]
    for entity_col in _PRIOR_STARTS:
        joined = joined.join(
            _compute_historical_effects(starts, entity_col, means),
            [entity_col, "day"],
            "left",
        )
        features += [f"coalesce({entity_col}_{outcome}, 0)" for outcome in _OUTCOMES]
    return joined.selectExpr(
        *starts.columns, f"array({', '.join(features)}) AS features"
    )


def build_start_features(
    game_logs: DataFrame,
    team_logs: DataFrame,
    rosters: DataFrame,
    training_season: int = TRAINING_SEASON,
) -> DataFrame:
    """Return each start with `fantasy_score`, `homered` and an array of pregame `features`.

    The features are home/away, batting order position, platoon advantage, and the batter's and
    opposing starter's results on earlier days relative to the training season mean. Players with no
    history are treated as average. Starts with a null date sort first in their season.
    """
    matchups = starts_with_matchup(game_logs, team_logs, rosters)
    context_df = matchups.selectExpr(
        *GAME_KEYS, "game_date", *_OUTCOMES, *_CONTEXT_EXPRS
    )
    starts = _with_features(context_df, training_season)
    return checkpoint(
        starts.selectExpr(
            *GAME_KEYS, "game_date", "fantasy_score", "hr > 0 AS homered", "features"
        )
    )


def _fit_linear_predictor(
    starts: DataFrame, label: str, season: int, family: str
) -> Column:
    """Fit a GLM on one season and return its linear predictor, or 0 without training data."""
    training_df = starts.filter(f"season = {season:d} AND {label} IS NOT NULL").select(
        expr(f"double({label}) AS label"),
        array_to_vector(col("features")).alias("features"),
    )
    if training_df.isEmpty():
        return lit(0.0)
    model = GeneralizedLinearRegression(family=family, regParam=0.001).fit(training_df)
    terms = "".join(
        f" + {float(weight)!r}D * features[{i}]"
        for i, weight in enumerate(model.coefficients)
    )
    return expr(f"{model.intercept!r}D{terms}")


def forecast_scores(
    starts: DataFrame, training_season: int = TRAINING_SEASON
) -> DataFrame:
    """Return starts after the training season with a ridge regression `predicted_score`.

    `starts` is the output of `build_start_features`.
    """
    prediction = F.round(
        _fit_linear_predictor(starts, "fantasy_score", training_season, "gaussian"), 6
    )
    return starts.filter(f"season > {training_season:d}").withColumn(
        "predicted_score", prediction
    )


def forecast_home_runs(
    starts: DataFrame, training_season: int = TRAINING_SEASON
) -> DataFrame:
    """Return starts after the training season with the predicted `probability` of a home run.

    `starts` is the output of `build_start_features`.
    """
    log_odds = _fit_linear_predictor(starts, "homered", training_season, "binomial")
    probability = F.round(1 / (1 + exp(-log_odds)), 6)
    return starts.filter(f"season > {training_season:d}").withColumn(
        "probability", probability
    )


def score_report(
    forecasts: DataFrame, starts: DataFrame, training_season: int = TRAINING_SEASON
) -> DataFrame:
    """Return per-season RMSE for the model and a baseline that predicts the training mean."""
    baseline = (
        starts.filter(f"season = {training_season:d}")
        .agg(avg("fantasy_score"))
        .scalar()
    )
    return (
        forecasts.filter("fantasy_score IS NOT NULL")
        .withColumn("baseline", baseline)
        .groupBy("season")
        .agg(
            *exprs(
                "count(*) AS n_starts",
                "sqrt(avg(pow(fantasy_score - predicted_score, 2))) AS model_rmse",
                "sqrt(avg(pow(fantasy_score - baseline, 2))) AS baseline_rmse",
            )
        )
    )


def home_run_report(forecasts: DataFrame) -> DataFrame:
    """Return the exact ROC AUC and calibration metrics of the home run forecasts per season."""
    histogram = (
        forecasts.filter("homered IS NOT NULL")
        .groupBy("season", "probability")
        .agg(
            *exprs(
                "double(count_if(homered)) AS hits",
                "double(count_if(NOT homered)) AS misses",
            )
        )
    )
    return (
        with_preceding(
            histogram,
            ["season"],
            "probability",
            "floor(probability * 1000)",
            below=PrecedingSum("misses"),
        )
        .groupBy("season")
        .agg(
            *exprs(
                "bigint(sum(hits + misses)) AS n_starts",
                "try_divide(sum(hits * (below + misses / 2)), sum(hits) * sum(misses)) AS auc",
                "sum(probability * (hits + misses)) / sum(hits + misses) AS mean_probability",
                "sum(hits) / sum(hits + misses) AS home_run_share",
            )
        )
    )
