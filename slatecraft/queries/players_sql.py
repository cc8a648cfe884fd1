"""DuckDB SQL equivalents of the queries in `queries.players`."""

from slatecraft.queries.common_sql import has_position_expr, pearson_expr, trim_expr
from slatecraft.queries.search_logs_sql import BEST_LINEUPS, RANKED_LINEUPS
from slatecraft.queries.searches_sql import TEMPLATE_POSITIONS
from slatecraft.queries.seasons_sql import (
    CURRENT_OUTINGS,
    PITCHER_GAME_SCORES,
    SCORED_STARTS,
)

PLAYERS_BY_POSITION = f"""
SELECT slate_id, t.position, n_slots, player_no, name, salary, proj_points
FROM slates JOIN ({TEMPLATE_POSITIONS}) t USING (template_id) JOIN pool_players p USING (slate_id)
WHERE {has_position_expr("p.position", "t.position")} AND salary IS NOT NULL AND isfinite(proj_points)
"""

VALUE_LEADERS = f"""
SELECT slate_id, position,
    CAST(row_number() OVER (PARTITION BY slate_id, position
        ORDER BY round(1000 * proj_points / salary, 9) DESC, salary, player_no)
        AS INTEGER) AS place,
    player_no, name, salary, proj_points, 1000 * proj_points / salary AS points_per_1k
FROM ({PLAYERS_BY_POSITION}) WHERE salary > 0 QUALIFY place <= 5
"""

UNDOMINATED_PLAYERS = f"""
WITH holders AS ({PLAYERS_BY_POSITION})
SELECT a.slate_id, a.position, a.player_no, a.salary, a.proj_points, count(b.player_no) AS n_better
FROM holders a LEFT JOIN holders b ON b.slate_id = a.slate_id AND b.position = a.position
    AND b.salary <= a.salary AND b.proj_points >= a.proj_points
    AND (b.salary < a.salary OR b.proj_points > a.proj_points)
GROUP BY ALL HAVING n_better < max(a.n_slots)
"""

SALARY_MOVES = f"""
SELECT *, lag(slate_date) OVER player AS previous_date,
    CAST(salary - lag(salary) OVER player AS DECIMAL(18, 2)) AS salary_change
FROM (
    SELECT site, team, {trim_expr("name")} AS name, slate_date, max(salary) AS salary,
        count(DISTINCT slate_id) AS n_slates
    FROM pool_players JOIN slates USING (slate_id) WHERE salary IS NOT NULL GROUP BY 1, 2, 3, 4
)
WHERE team IS NOT NULL AND name != ''
WINDOW player AS (PARTITION BY site, team, name ORDER BY slate_date)
"""

SALARY_VALUE_MODEL = """
WITH players AS (
    SELECT *, if(list_has_any(string_split(position, '/'), ['P', 'SP', 'RP']), 'pitcher', 'batter')
        AS role
    FROM pool_players JOIN slates USING (slate_id)
    WHERE salary IS NOT NULL AND isfinite(proj_points)
), lines AS (
    SELECT site, role, min(proj_points) < max(proj_points) AS varies, avg(salary) AS mean,
        regr_slope(salary, proj_points) AS slope, regr_intercept(salary, proj_points) AS intercept
    FROM players GROUP BY ALL
)
SELECT slate_id, player_no, site, role, salary,
    if(varies, intercept + slope * proj_points, mean) AS expected_salary,
    CASE WHEN expected_salary > 0 THEN salary / expected_salary END AS price_ratio
FROM players JOIN lines USING (site, role)
"""

# DuckDB has no NFKD normalization; stripping accents is equivalent for names without ligatures
# or full-width characters.
_NORMALIZED_NAME = (
    "nullif(regexp_replace(lower(strip_accents(name)), '[^a-z]', '', 'g'), '')"
)


def _build_name_links_sql(reference_table: str) -> str:
    return f"""
WITH players AS (SELECT *, {_NORMALIZED_NAME} AS folded FROM pool_players JOIN slates USING (slate_id)),
nearest AS (
    SELECT slate_id, player_no, player_id, levenshtein(p.folded, r.folded) AS edits
    FROM players p JOIN (SELECT *, {_NORMALIZED_NAME} AS folded FROM {reference_table}) r
        ON r.team = p.team AND r.season = year(slate_date)
    WHERE edits <= 1 QUALIFY edits = min(edits) OVER (PARTITION BY slate_id, player_no)
)
SELECT slate_id, player_no,
    CASE count(DISTINCT n.player_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'linked'
        ELSE 'ambiguous' END AS status,
    CASE count(DISTINCT n.player_id) WHEN 1 THEN min(n.player_id) END AS player_id,
    CAST(min(edits) AS INTEGER) AS distance
FROM players LEFT JOIN nearest n USING (slate_id, player_no) GROUP BY slate_id, player_no
"""


PLAYER_NAME_LINKS = _build_name_links_sql("rosters")

ACTUAL_POINTS = f"""
SELECT slate_id, player_no, site, slate_date, fantasy_score AS actual,
    CASE WHEN isfinite(proj_points) THEN proj_points END AS projected
FROM ({PLAYER_NAME_LINKS}) l JOIN pool_players USING (slate_id, player_no)
JOIN slates USING (slate_id)
JOIN ({SCORED_STARTS}) s ON s.player_id = l.player_id AND game_date = slate_date
QUALIFY row_number() OVER (PARTITION BY slate_id, player_no ORDER BY row_no) = 1
    AND actual IS NOT NULL
"""

PROJECTION_ACCURACY = f"""
SELECT site, CAST(date_trunc('month', slate_date) AS DATE) AS month, count(*) AS n_players,
    avg(projected) AS mean_projected, avg(actual) AS mean_actual,
    avg(abs(projected - actual)) AS mae, sqrt(avg(pow(projected - actual, 2))) AS rmse,
    {pearson_expr("projected", "actual")} AS correlation
FROM ({ACTUAL_POINTS}) WHERE projected IS NOT NULL GROUP BY 1, 2
"""

LINEUP_BACKTEST = f"""
SELECT run_id, score, count(*) AS n_picks, count(actual) AS n_scored,
    sum(projected) AS projected_points, sum(actual) AS actual_points
FROM ({BEST_LINEUPS}) JOIN search_runs USING (run_id)
LEFT JOIN ({ACTUAL_POINTS}) USING (slate_id, player_no) GROUP BY run_id, score
"""

SLATE_RESULTS = f"""
WITH players AS (
    SELECT *, if(list_has_any(split(position, '/'), ['P', 'SP', 'RP']), 'pitcher', 'batter') AS role
    FROM pool_players JOIN slates USING (slate_id)
), links AS (
    SELECT 'batter' AS role, * FROM ({PLAYER_NAME_LINKS})
    UNION ALL SELECT 'pitcher', * FROM ({_build_name_links_sql(f"({CURRENT_OUTINGS})")})
), starts AS (
    SELECT 'batter' AS role, player_id, game_date AS slate_date, row_no, fantasy_score
    FROM ({SCORED_STARTS})
    UNION ALL SELECT 'pitcher', player_id, game_date, row_no, fantasy_score
    FROM ({PITCHER_GAME_SCORES})
)
SELECT slate_id, player_no, role, player_id, fantasy_score AS actual,
    CASE WHEN actual IS NOT NULL THEN 'scored' WHEN row_no IS NOT NULL THEN 'unreadable'
        WHEN player_id IS NOT NULL THEN 'no_start' ELSE 'unlinked' END AS status
FROM players JOIN links USING (role, slate_id, player_no)
LEFT JOIN starts USING (role, player_id, slate_date)
QUALIFY row_number() OVER (PARTITION BY slate_id, player_no ORDER BY row_no) = 1
"""

CONTEST_STANDINGS = f"""
SELECT slate_id, player_nos, score, CAST(count(actual) AS INTEGER) AS n_scored,
    coalesce(round(sum(actual), 6), 0) AS actual_points,
    rank() OVER (PARTITION BY slate_id ORDER BY score DESC) AS projected_rank,
    rank() OVER (PARTITION BY slate_id ORDER BY actual_points DESC) AS actual_rank
FROM (SELECT *, unnest(player_nos) AS player_no FROM ({RANKED_LINEUPS}))
JOIN ({SLATE_RESULTS}) USING (slate_id, player_no) GROUP BY slate_id, player_nos, score
"""
