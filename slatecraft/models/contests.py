"""Monte Carlo estimates of each lineup's risk and probability of winning or cashing (top half).

Each simulated contest samples every player's score from their previous starts. A slate's entries
are split into blocks of bounded size. Single-block slates are evaluated in one pass. Larger slates
take three passes over the same simulated contests: find the top total and bound the median, count
the totals within those bounds, then compare each entry with the top total and the median.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from slatecraft.functions import exprs
from slatecraft.operators.groups import join_lookup, repartition_evenly, window_spec_sql
from slatecraft.session import ScratchSpace, write_and_reread

# At this sample size, an estimated probability p has a standard error of 0.022 * sqrt(p * (1 - p)).
N_CONTESTS = 2048
ENTRIES_PER_BLOCK = 16_384
_TOTALS_PER_BATCH = 1 << 16
_MIN_CONTESTS_PER_BATCH = 16
_SLATE_KEYS = ["slate_id", "n_entries"]


def build_player_histories(players: DataFrame, starts: DataFrame) -> DataFrame:
    """Build each pool player's `history`, a histogram of their scores before the slate date.

    `players` requires `role`, `player_id`, `slate_date` and `proj_points`. Players with no previous
    starts fall back to `proj_points` as their only score. `starts` requires `role`, `player_id`,
    `game_date` and `fantasy_score`.
    """
    player_keys = ["role", "player_id"]
    player_day_keys = ["role", "player_id", "slate_date"]
    scored_starts = starts.filter("fantasy_score IS NOT NULL")
    histories = (
        players.select(*player_day_keys)
        .distinct()
        .join(
            scored_starts.groupBy(*player_keys, "game_date", "fantasy_score").count(),
            player_keys,
        )
        .filter("game_date < slate_date")
        .groupBy(*player_day_keys, col("fantasy_score").alias("score"))
        .agg(F.sum("count").alias("n"))
        .groupBy(*player_day_keys)
        .agg(expr("sort_array(collect_list(struct(score, n))) AS history"))
    )
    history_sql = (
        "coalesce(history, array(struct(proj_points AS score, 1L AS n))) AS history"
    )
    joined = join_lookup(players, histories, player_day_keys, "left")
    return joined.selectExpr("slate_id", "player_no", history_sql)


class _EntryBlock:
    """A block of one slate's entries, stored as a player index matrix with score histories."""

    def __init__(self, row: pa.RecordBatch):
        self.slate_id = row["slate_id"][0]
        self.entries = row["entries"].flatten()
        players = row["players"].flatten()
        player_nos, player_indices = np.unique(
            self.entries.flatten().to_numpy(), return_inverse=True
        )
        entry_sizes = self.entries.value_lengths().to_numpy()
        # Pad shorter entries with a dummy player that always scores zero.
        self._picks = np.full((entry_sizes.max(), len(entry_sizes)), len(player_nos))
        self._picks.T[np.arange(entry_sizes.max()) < entry_sizes[:, None]] = (
            player_indices
        )
        players = players.take(
            np.searchsorted(players.field("player_no").to_numpy(), player_nos)
        )
        self._seeds = players.field("seed").to_numpy().view(np.uint64)
        histories = players.field("history")
        self._scores, self._counts = (
            field.to_numpy() for field in histories.flatten().flatten()
        )
        self._owners = histories.value_parent_indices().to_numpy()
        self._sizes = np.bincount(self._owners, self._counts).astype(np.int64)

    def _per_entry(self, player_values: np.ndarray) -> np.ndarray:
        padded = np.concatenate([player_values, np.zeros_like(player_values[:1])])
        sums = padded.take(self._picks[0], axis=0)
        for player_indices in self._picks[1:]:
            sums += padded.take(player_indices, axis=0)
        return sums

    def moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact mean and standard deviation of each entry's total."""
        means = np.bincount(self._owners, self._counts * self._scores) / self._sizes
        deviations = self._scores - means[self._owners]
        sum_squares = np.bincount(self._owners, self._counts * deviations**2)
        return self._per_entry(means), np.sqrt(
            self._per_entry(sum_squares / self._sizes)
        )

    def totals(self, n_contests: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of contest indices, each with a contest-by-entry matrix of totals."""
        draws = [
            np.random.default_rng(seed).integers(end - size, end, n_contests)
            for seed, size, end in zip(self._seeds, self._sizes, np.cumsum(self._sizes))
        ]
        points = self._scores[
            np.searchsorted(np.cumsum(self._counts), draws, side="right")
        ]
        batch_size = max(
            _MIN_CONTESTS_PER_BATCH, _TOTALS_PER_BATCH // len(self.entries)
        )
        for offset in range(0, n_contests, batch_size):
            totals = self._per_entry(points[:, offset : offset + batch_size]).round(6)
            yield offset + np.arange(totals.shape[1]), np.ascontiguousarray(totals.T)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_EntryBlock]:
    return (
        _EntryBlock(batch.slice(row, 1))
        for batch in batches
        for row in range(len(batch))
    )


def _compute_cutoffs(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's top total, number of entries tied at it, and cash line for each contest."""
    top = totals.max(axis=1)
    middle = totals.shape[1] // 2
    return (
        top,
        (totals == top[:, None]).sum(axis=1),
        np.partition(totals, middle)[:, middle].copy(),
    )


def _compute_block_cutoffs(
    batches: Iterator[pa.RecordBatch], n_contests: int
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        chunks = [
            (contests, *_compute_cutoffs(totals))
            for contests, totals in block.totals(n_contests)
        ]
        columns = [
            pa.repeat(block.slate_id, n_contests),
            *map(np.concatenate, zip(*chunks)),
        ]
        yield pa.record_batch(columns, ["slate_id", "contest", "top", "n_top", "cash"])


def _compute_cutoff_bounds(blocks: DataFrame, n_contests: int) -> DataFrame:
    """Return each slate's `top` total, tie count and median bounds, as arrays indexed by contest.

    At least half of each block scores at or above the lowest block median, and less than half
    scores above the highest, so the slate's median lies between `low` and `high`, inclusive.
    """
    block_cutoffs = repartition_evenly(blocks).mapInArrow(
        partial(_compute_block_cutoffs, n_contests=n_contests),
        "slate_id long, contest long, top double, n_top long, cash double",
    )
    return (
        block_cutoffs.groupBy("slate_id", "contest", "top")
        .agg(*exprs("sum(n_top) AS n_top", "min(cash) AS low", "max(cash) AS high"))
        .groupBy("slate_id", "contest")
        .agg(
            *exprs(
                "max(top) top",
                "max_by(n_top, top) n_top",
                "min(low) low",
                "max(high) high",
            )
        )
        .groupBy("slate_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(contest, top, n_top, low, high))) AS lines"
            )
        )
        .selectExpr("slate_id", "lines.top", "lines.n_top", "lines.low", "lines.high")
    )


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a histogram per block and contest of totals at or above `low`, clipped to `high`.

    Entries are hashed into blocks, so block medians are similar and few totals fall within bounds.
    """
    for batch in batches:
        for row, block in enumerate(_blocks([batch])):
            low, high = (batch[name][row].values.to_numpy() for name in ("low", "high"))
            chunks = []
            for contests, batch_totals in block.totals(len(low)):
                for contest, totals in zip(contests, batch_totals):
                    clip_mask = totals >= high[contest]
                    values, counts = np.unique(
                        totals[(totals >= low[contest]) & ~clip_mask],
                        return_counts=True,
                    )
                    values = np.append(values, high[contest])
                    counts = np.append(counts, clip_mask.sum())
                    chunks.append((np.full(len(counts), contest), values, counts))
            columns = list(map(np.concatenate, zip(*chunks)))
            key_columns = (
                pa.repeat(batch[name][row], len(columns[0])) for name in _SLATE_KEYS
            )
            yield pa.record_batch(
                [*key_columns, *columns], [*_SLATE_KEYS, "contest", "total", "n"]
            )


def _compute_cash_lines(blocks_with_bounds: DataFrame) -> DataFrame:
    """Return each slate's cash line (the lowest total that cashes), indexed by contest.

    The input blocks must include `low` and `high` from `_compute_cutoff_bounds`.
    """
    contest_keys = [*_SLATE_KEYS, "contest"]
    schema = "slate_id long, n_entries long, contest long, total double, n long"
    return (
        repartition_evenly(blocks_with_bounds)
        .mapInArrow(_histograms, schema)
        .groupBy(*contest_keys, "total")
        .agg(expr("sum(n) AS n"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({window_spec_sql(contest_keys, 'total DESC')}) AS n_at_least",
        )
        .groupBy(*contest_keys)
        .agg(expr("max(if(2 * n_at_least >= n_entries, total, NULL)) AS cash"))
        .groupBy("slate_id")
        .agg(expr("sort_array(collect_list(struct(contest, cash))).cash AS cash"))
    )


def _compute_entry_stats(
    batches: Iterator[pa.RecordBatch], n_contests: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-entry statistics using the slate's cutoffs, falling back to the block's own."""
    for batch in batches:
        for block, *slate_cutoffs in zip(
            _blocks([batch]), batch["top"], batch["n_top"], batch["cash"]
        ):
            cutoffs = [
                cutoff.values.to_numpy() for cutoff in slate_cutoffs if cutoff.is_valid
            ]
            wins, cashes = np.zeros((2, len(block.entries)))
            for contests, totals in block.totals(n_contests):
                top, n_top, cash_line = [
                    cutoff[contests] for cutoff in cutoffs
                ] or _compute_cutoffs(totals)
                contest_indices, winners = np.divmod(
                    np.flatnonzero(totals == top[:, None]), len(wins)
                )
                np.add.at(wins, winners, 1 / n_top[contest_indices])
                cashes += (totals >= cash_line[:, None]).sum(axis=0, dtype=np.int32)
            mean, stddev = block.moments()
            yield pa.record_batch(
                {
                    "slate_id": pa.repeat(block.slate_id, len(wins)),
                    "player_nos": block.entries,
                    "mean_points": mean,
                    "sd_points": stddev,
                    "win_chance": wins / n_contests,
                    "cash_chance": cashes / n_contests,
                }
            )


def estimate_win_probabilities(
    entries: DataFrame,
    histories: DataFrame,
    seed: int = 0,
    n_contests: int = N_CONTESTS,
    entries_per_block: int = ENTRIES_PER_BLOCK,
) -> DataFrame:
    """Return score moments and probabilities for each distinct entry (`slate_id`, `player_nos`).

    `win_chance` is the expected share of first place, with ties split evenly. `cash_chance` is the
    probability that fewer than half of the slate's entries score higher. Slates missing from
    `histories` (see `build_player_histories`) produce no rows. A player's random draws depend only
    on `seed`, `slate_id` and `player_no`.
    """
    player_sql = (
        f"struct(player_no, xxhash64({seed:d}L, slate_id, player_no) AS seed, history)"
    )
    pools = histories.groupBy("slate_id").agg(
        expr(f"sort_array(collect_list({player_sql})) players")
    )
    block_id = expr(
        f"pmod(xxhash64(player_nos), ceil(n_entries / {entries_per_block:d})) AS block"
    )
    with ScratchSpace(entries.sparkSession) as scratch:
        entries = scratch.save(entries.select("slate_id", "player_nos"))
        entry_counts = entries.groupBy("slate_id").agg(count("*").alias("n_entries"))
        blocks = scratch.save(
            join_lookup(entries, entry_counts, ["slate_id"])
            .groupBy("slate_id", "n_entries", block_id)
            .agg(expr("sort_array(collect_list(player_nos)) AS entries"))
            .join(pools, "slate_id")
        )
        large_slate_blocks = blocks.filter(f"n_entries > {entries_per_block:d}")
        bounds = scratch.save(_compute_cutoff_bounds(large_slate_blocks, n_contests))
        blocks_with_bounds = large_slate_blocks.join(
            bounds.select("slate_id", "low", "high"), "slate_id"
        )
        cutoffs = bounds.drop("low", "high").join(
            _compute_cash_lines(blocks_with_bounds), "slate_id"
        )
        return write_and_reread(
            repartition_evenly(
                blocks.join(scratch.save(cutoffs), "slate_id", "left")
            ).mapInArrow(
                partial(_compute_entry_stats, n_contests=n_contests),
                """slate_id long, player_nos array<int>, mean_points double, sd_points double,
                    win_chance double, cash_chance double""",
            )
        )
