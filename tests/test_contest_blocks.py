"""Tests for contest simulation with entries split into many blocks, using synthetic players."""

import itertools
import math

from slatecraft.models import contests
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import frame


def test_blockwise_simulation_matches_single_pass_and_shuffles_few_totals(
    spark, monkeypatch
):
    lineups = [
        (1, player_nos)
        for size in (4, 5)
        for player_nos in itertools.combinations(range(16), size)
    ]
    entries = frame(spark, "slate_id long, player_nos array<int>", lineups)
    histories = frame(
        spark,
        "slate_id long, player_no int, history array<struct<score: double, n: long>>",
        [(1, n, [(-math.sqrt(n + 0.3), 1), (math.log(n + 2.7), 2)]) for n in range(16)],
    )
    n_histogram_rows = spark.sparkContext.accumulator(0)
    original_histograms = contests._histograms

    def counting_histograms(batches, **options):
        for batch in original_histograms(batches, **options):
            n_histogram_rows.add(len(batch))
            yield batch

    expected = collect_rows(
        contests.estimate_win_probabilities(entries, histories, n_contests=64)
    )
    monkeypatch.setattr(contests, "_histograms", counting_histograms)
    actual = contests.estimate_win_probabilities(
        entries, histories, n_contests=64, entries_per_block=1000
    )
    assert_same_rows(actual, expected)
    assert 0 < n_histogram_rows.value < 0.1 * 64 * len(lineups)
