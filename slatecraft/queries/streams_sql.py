"""DuckDB SQL equivalents of the final output tables of `queries.streams`."""

from slatecraft.queries.search_logs_sql import WINNERS
from slatecraft.queries.seasons_sql import IS_START, SCORED_ROWS, SCORED_STARTS

STREAM_SLATE_READINESS = r"""
WITH saves AS (
    SELECT DISTINCT path, saved_at, regexp_replace(path, '/[^/]*$', '') AS folder FROM slate_pages
    WHERE html IS NOT NULL AND regexp_matches(path, '/(batting|pitching)\.html$')
), folders AS (
    SELECT folder, min(saved_at) FILTER (path LIKE '%/batting.html') AS batting_at,
        min(saved_at) FILTER (path LIKE '%/pitching.html') AS pitching_at,
        CASE count(DISTINCT path) WHEN 2 THEN greatest(batting_at, pitching_at) END AS ready_at
    FROM saves GROUP BY folder
)
SELECT folders.*, count(*) FILTER (saved_at > ready_at) AS n_refreshes
FROM folders JOIN saves USING (folder) GROUP BY ALL
"""

STREAM_BATTER_TOTALS = f"""
SELECT player_id, season, count(*) AS n_starts, count(fantasy_score) AS n_scored,
    sum(fantasy_score) AS total_score, max(fantasy_score) AS best_score
FROM ({SCORED_STARTS}) GROUP BY ALL
"""

STREAM_STARTER_JOIN = f"""
SELECT player_id, season, g.row_no, g.fetched_at, t.row_no AS team_row_no,
    t.fetched_at AS team_fetched_at, team, date_text, fantasy_score, starter_hand, opposing_starter
FROM ({SCORED_ROWS}) g JOIN (SELECT DISTINCT * FROM team_logs) t USING (team, season, date_text)
WHERE {IS_START} AND abs(epoch(g.fetched_at) - epoch(t.fetched_at)) <= 72 * 3600
"""

STREAM_BEST_LINEUPS = (
    f"SELECT run_id, iter, ant, score, salary, player_nos FROM ({WINNERS})"
)

STREAM_SEARCH_THROUGHPUT = """
SELECT slate_id, date_trunc('minute', finished_at) AS window_start, count(*) AS n_ants,
    count(*) FILTER (coalesce(len(picks), 0) = 0) AS n_dead_ends, count(DISTINCT run_id) AS n_runs
FROM (SELECT DISTINCT * FROM ant_lineups) GROUP BY ALL
"""
