"""Single-player swaps for winning lineups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatecraft.functions import exprs
from slatecraft.functions.fragments import array_sum, cents
from slatecraft.operators.groups import top_k_per_group
from slatecraft.operators.search.colonies import explode_player_positions
from slatecraft.operators.search.skyline import build_shortlists
from slatecraft.session import write_and_reread


def _join_replacement_candidates(picks: DataFrame, players: DataFrame) -> DataFrame:
    """Join each `get_winning_picks` row to the usable players eligible for its slot's position."""
    outgoing_picks = picks.selectExpr(
        "run_id",
        "line_no",
        "slate_id",
        "metric",
        "slot_position AS position",
        "player_nos",
        "unspent",
        "player_no AS out_player_no",
        "salary AS out_salary",
        "metric_value AS out_value",
    )
    return outgoing_picks.join(
        explode_player_positions(players), ["slate_id", "metric", "position"]
    )


def find_late_swap_options(
    picks: DataFrame, players: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` affordable replacements for each pick, in case the player is scratched."""
    candidates = _join_replacement_candidates(picks, players).filter(
        "salary <= unspent + out_salary AND NOT array_contains(player_nos, player_no)"
    )
    top_candidates = top_k_per_group(
        candidates, ["run_id", "line_no"], "metric_value DESC, salary, player_no", k
    )
    return top_candidates.select(
        "run_id",
        "line_no",
        "place",
        "out_player_no",
        "player_no",
        "salary",
        "metric_value",
    )


# The highest-gain swap for the state `now`, or null. Ties go to the lowest line, then player.
_BEST_SWAP = """array_min(transform(
    filter(options, o -> o.player.value > now.lineup[o.line].value
        AND o.player.cents - now.lineup[o.line].cents <= now.unspent
        AND NOT array_contains(now.lineup.player_no, o.player.player_no)),
    o -> struct(-round(o.player.value - now.lineup[o.line].value, 6) AS loss,
        o.line AS line, o.player AS player)))"""
_STATE_AFTER_SWAP = """struct(
    transform(now.lineup, (player, line) -> if(line = swap.line, swap.player, player)) AS lineup,
    now.unspent + now.lineup[swap.line].cents - swap.player.cents AS unspent,
    now.n_swaps + 1 AS n_swaps,
    false AS done)"""
_CONVERGED_STATE = "struct(now.lineup, now.unspent, now.n_swaps, true AS done)"
_SWAP_STEP = f"transform(array({_BEST_SWAP}), swap -> if(swap.loss < 0, {_STATE_AFTER_SWAP}, {_CONVERGED_STATE}))[0]"
# A line's value only increases, so no option is applied twice and one step per option suffices.
_FINAL_SWAP_STATE = f"""aggregate(options, struct(lineup, unspent, 0 AS n_swaps, false AS done),
    (now, _) -> if(now.done, now, {_SWAP_STEP}))"""


def apply_greedy_swaps(picks: DataFrame, players: DataFrame) -> DataFrame:
    """Apply the best affordable single swap to each winning lineup until no swap improves it.

    A candidate dominated by as many players as the lineup holds is never the best swap, since one
    of those is always available. The few remaining candidates fit in one row with the lineup, so
    all swaps run in a single `aggregate` expression.
    """
    picks = write_and_reread(picks)
    improving_candidates = (
        _join_replacement_candidates(picks, players)
        .filter("metric_value > out_value")
        .selectExpr("*", "size(player_nos) AS needed")
    )
    # Gains are compared to six decimal places, with ties broken by player number.
    dominance_condition = """other.metric_value
        >= player.metric_value + if(other.player_no < player.player_no, 0, 2e-6)"""
    option_struct = """struct(line_no - 1 AS line,
        struct(p.player_no, p.cents, p.metric_value AS value) AS player)"""
    options = (
        build_shortlists(
            improving_candidates, ["run_id", "line_no"], dominance_condition
        )
        .groupBy("run_id")
        .agg(
            expr(
                f"flatten(collect_list(transform(players, p -> {option_struct}))) AS options"
            )
        )
    )
    player_struct = f"struct(player_no, {cents('salary')} AS cents, metric_value AS value) AS player"
    lineups = picks.groupBy("run_id").agg(
        *exprs(
            f"sort_array(collect_list(struct(line_no, {player_struct}))).player AS lineup",
            f"{cents('max(unspent)')} AS unspent",
        )
    )
    return (
        lineups.join(options, "run_id", "left")
        .withColumn("options", expr("coalesce(options, array())"))
        .selectExpr("run_id", f"inline(array({_FINAL_SWAP_STATE}))")
        .selectExpr(
            "run_id",
            "posexplode(lineup.player_no) AS (line, player_no)",
            "n_swaps",
            f"round({array_sum('lineup.value')}, 6) AS score",
        )
        .selectExpr("run_id", "line + 1 AS line_no", "player_no", "n_swaps", "score")
    )
