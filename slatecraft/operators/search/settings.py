"""Settings for the ant colony search."""

from dataclasses import asdict, dataclass, fields
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from slatecraft.functions.cells import MONEY

# Default pool columns that a run can maximize.
METRICS = ("proj_points", "woba")

# Players at these positions get a third and a half of the usual deposit, because a lineup has
# three outfielders and two starting pitchers.
DEPOSIT_DIVISORS = {"OF": 3, "SP": 2}

_SETTING_TYPES = {
    "template_id": "string",
    "metric": "string",
    "iters": "int",
    "cap": MONEY,
}


@dataclass(frozen=True)
class Settings:
    """Search settings shared by all slates in a job."""

    template_id: str = "nine"
    metric: str = "proj_points"
    alpha: float = 1.2
    beta: float = 0.5
    evaporation_rate: float = 0.05
    iters: int = 10
    cap: float = 50000
    q: float = 10.0
    initial_pheromone: float = 10.0
    boost: float = 2.0

    def fill(self, runs: DataFrame) -> DataFrame:
        """Add missing setting columns to `runs` and cast existing ones to the expected types."""
        columns = {}
        for name, value in asdict(self).items():
            value_expr = name if name in runs.columns else repr(str(value))
            columns[name] = expr(
                f"cast({value_expr} AS {_SETTING_TYPES.get(name, 'double')})"
            )
        if "template_id" not in runs.columns:
            # Catalyst would constant-fold a plain literal join key and plan a nested-loop join.
            columns["template_id"] = explode(array(columns["template_id"]))
        return runs.withColumns(columns)


SETTING_NAMES = tuple(setting.name for setting in fields(Settings))


class OutputLevel(Enum):
    """Level of detail in the search output."""

    WINNERS = "only the winner of each run"
    RECORDS = "only the ants that set a record"
    SCORES = "every ant, but picks only for records"
    PICKS = "every ant with its picks"

    @property
    def has_all_ants(self) -> bool:
        """Whether the output includes ants that did not set a record."""
        return self in (OutputLevel.SCORES, OutputLevel.PICKS)


def has_valid_settings() -> Column:
    """Check that a run has a positive `q` and an evaporation rate in [0, 1)."""
    return expr(
        "q > 0 AND NOT isnan(q) AND evaporation_rate >= 0 AND evaporation_rate < 1"
    )
