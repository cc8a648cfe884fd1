"""Two-stage search: pitchers by projected points, then batters by wOBA under the remaining cap."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from slatecraft.functions.fragments import MONEY, array_sum
from slatecraft.operators.search.colony_search import ColonySearch
from slatecraft.operators.search.settings import DEPOSIT_DIVISORS, OutputLevel, Settings
from slatecraft.session import write_and_reread


@dataclass(frozen=True)
class StageSettings:
    """Settings for both stages. The second stage's cap is `cap` minus the pitchers' salaries."""

    cap: float = Settings.cap
    pitcher_q: float = Settings.q
    # wOBA is about a thirtieth of projected points, so its deposits get a smaller divisor.
    batter_q: float = 0.35
    divisors: Mapping[str, float] = field(default_factory=DEPOSIT_DIVISORS.copy)

    @property
    def first(self) -> Settings:
        """Settings for the full-lineup search that selects the pitchers."""
        return Settings(
            template_id="ten", metric="proj_points", cap=self.cap, q=self.pitcher_q
        )

    @property
    def second(self) -> Settings:
        """Settings for the batter search."""
        return Settings(template_id="eight", metric="woba", q=self.batter_q)


def search_in_two_stages(
    runs: DataFrame,
    pools: DataFrame,
    slots: DataFrame,
    stages: StageSettings = StageSettings(),
    seed: int = 0,
    first_stage_filter: str = "true",
    second_stage_filter: str = "true",
) -> DataFrame:
    """Return the `pitchers` and both stages' results for each run with a first-stage winner.

    The results are `first_batters`, `first_score`, `second_batters` and `second_score`; the last
    two are null if the second stage has no winner. `runs` must have `run_id` and `slate_id`, and
    may override `iters` and `cap`. All runs and both stages share the packed `pools`. The filters
    are player eligibility conditions, as in `ColonySearch`.
    """
    search = ColonySearch(
        stages.first.fill(runs), pools, slots, stages.divisors, first_stage_filter
    )
    first_winners = write_and_reread(
        search.attempts(2 * seed, OutputLevel.WINNERS).selectExpr(
            "run_id",
            "filter(picks, pick -> pick.slot_position = 'SP') AS pitchers",
            "filter(picks, pick -> pick.slot_position != 'SP') AS first_batters",
            "score AS first_score",
        )
    )
    remaining_cap = f"cap - {array_sum('pitchers.salary', MONEY)} AS cap"
    batter_runs = search.colonies.join(first_winners, "run_id").selectExpr(
        *runs.drop("cap").columns, remaining_cap, "pitchers.player_no AS locked"
    )
    batter_filter = (
        f"NOT array_contains(locked, player.player_no) AND ({second_stage_filter})"
    )
    search = ColonySearch(
        stages.second.fill(batter_runs), pools, slots, stages.divisors, batter_filter
    )
    second_winners = search.attempts(2 * seed + 1, OutputLevel.WINNERS).selectExpr(
        "run_id", "picks AS second_batters", "score AS second_score"
    )
    return first_winners.join(second_winners, "run_id", "left")
