"""DuckDB SQL equivalents of the queries in `queries.seasons`."""

from slatecraft.queries.common_sql import parse_number_expr, pearson_expr, trim_expr

IS_START = "(inngs LIKE '%GS%' OR inngs LIKE '%CG%')"

_COUNT_COLUMNS = "pa ab r h doubles triples hr rbi bb so hbp sf sb bop".split()

SCORED_ROWS = f"""
SELECT *, h - doubles - triples - hr AS singles,
    3 * singles + 5 * doubles + 8 * triples + 10 * hr + 2 * (rbi + r + bb + hbp) + 5 * sb
        AS fantasy_score
FROM (
    SELECT DISTINCT player_id, season, row_no, fetched_at, team, opp, date_text, away, inngs,
        {", ".join(f"{parse_number_expr(count)} AS {count}" for count in _COUNT_COLUMNS)}
    FROM game_logs
)
"""

CURRENT_GAMES = f"""
SELECT * FROM ({SCORED_ROWS})
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY player_id, season, row_no)
"""

CURRENT_TEAM_GAMES = """
SELECT * FROM team_logs
QUALIFY row_number() OVER (PARTITION BY team, season, row_no ORDER BY fetched_at DESC) = 1
"""

_GAME_DATE = r"""CAST(try_strptime(
    season || ' ' || regexp_extract(date_text, '^[A-Z][a-z][a-z] \d+'), '%Y %b %d') AS DATE)"""

SCORED_STARTS = f"""
SELECT player_id, season, row_no, team, opp, date_text, {_GAME_DATE} AS game_date,
    if(away = '@', 1, 0) AS away, {", ".join(_COUNT_COLUMNS)}, singles, fantasy_score
FROM ({CURRENT_GAMES}) WHERE {IS_START}
"""

CURRENT_OUTINGS = """
SELECT * FROM pitcher_logs
QUALIFY row_number() OVER (PARTITION BY player_id, season, row_no ORDER BY fetched_at DESC) = 1
"""

PITCHER_GAME_SCORES = rf"""
SELECT *, round(0.75 * outs + 2 * so + 4 * win - 2 * er - 0.6 * (h + bb + hbp), 6) AS fantasy_score
FROM (
    SELECT player_id, season, row_no, name, team, opp, {_GAME_DATE} AS game_date,
        CASE WHEN regexp_full_match({trim_expr("ip")}, '\d\d?(\.[012])?')
            THEN CAST(10 * {parse_number_expr("ip")} - 7 * floor({parse_number_expr("ip")}) AS INTEGER) END AS outs,
        if({trim_expr("decision")} = 'W', 1, 0) AS win,
        {", ".join(f"{parse_number_expr(count)} AS {count}" for count in ("h", "er", "bb", "so", "hbp"))}
    FROM ({CURRENT_OUTINGS}) WHERE {IS_START}
)
"""

_WITHOUT_GAME_SCORE = r"regexp_replace(opposing_starter, '\([+-]?\d+\)$', '')"

OPPOSING_STARTER_JOIN = f"""
SELECT player_id, season, s.row_no, t.row_no AS team_row_no, team, s.opp, date_text, s.away,
    fantasy_score,
    if(player_id IN (SELECT player_id FROM rosters WHERE is_lefty), 'L', 'R') AS hand,
    starter_hand, opposing_starter, nullif({trim_expr(_WITHOUT_GAME_SCORE)}, '') AS starter_name
FROM ({SCORED_STARTS}) s JOIN ({CURRENT_TEAM_GAMES}) t USING (team, season, date_text)
"""

SEASON_TABLE_UPSERT = f"""
SELECT player_id, season, row_no, s.team, s.date_text, fantasy_score,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS fetched_at,
    count(DISTINCT fetched_at) AS n_versions
FROM ({SCORED_STARTS}) s JOIN game_logs USING (player_id, season, row_no) GROUP BY ALL
"""

UNMATCHED_STARTS = f"""
SELECT *, CASE
    WHEN n_matches > 1 THEN 'repeated_date'
    WHEN coalesce(team, '') = '' OR coalesce(date_text, '') = '' THEN 'no_key'
    WHEN EXISTS (FROM team_logs t WHERE t.team = u.team AND t.season = u.season) THEN 'no_date'
    ELSE 'no_team_log' END AS reason
FROM (
    SELECT player_id, season, s.row_no, team, date_text, count(t.row_no) AS n_matches
    FROM ({SCORED_STARTS}) s LEFT JOIN ({CURRENT_TEAM_GAMES}) t USING (team, season, date_text)
    GROUP BY ALL
) u
WHERE n_matches != 1
"""

TEAM_TOTAL_RECONCILIATION = f"""
WITH players AS (
    SELECT team, season, date_text, count(*) AS n, sum(r) AS r, sum(h) AS h, sum(hr) AS hr
    FROM ({CURRENT_GAMES}) GROUP BY ALL
), teams AS (
    SELECT team, season, date_text, count(*) AS n,
        sum({parse_number_expr("r")}) AS r, sum({parse_number_expr("h")}) AS h, sum({parse_number_expr("hr")}) AS hr
    FROM ({CURRENT_TEAM_GAMES}) GROUP BY ALL
), days AS (
    SELECT team, season, date_text,
        coalesce(p.n, 0) AS n_player_rows, coalesce(t.n, 0) AS n_team_rows,
        coalesce(p.r, 0) AS player_r, coalesce(p.h, 0) AS player_h, coalesce(p.hr, 0) AS player_hr,
        coalesce(t.r, 0) AS team_r, coalesce(t.h, 0) AS team_h, coalesce(t.hr, 0) AS team_hr
    FROM players p FULL JOIN teams t USING (team, season, date_text)
)
SELECT team, season, date_text,
    CASE WHEN n_team_rows = 0 THEN 'no_team_row' WHEN n_player_rows = 0 THEN 'no_player_rows'
        WHEN (player_r, player_h, player_hr) != (team_r, team_h, team_hr) THEN 'differs'
    END AS status,
    * EXCLUDE (team, season, date_text)
FROM days WHERE team != '' AND date_text != '' AND status IS NOT NULL
"""

TEAM_STINTS = f"""
SELECT player_id, season,
    CAST(rank() OVER (PARTITION BY player_id, season ORDER BY min(row_no)) AS INTEGER) AS stint_no,
    team, min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(*) AS n_games,
    count(*) FILTER ({IS_START}) AS n_starts
FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season ORDER BY row_no)
        - row_number() OVER (PARTITION BY player_id, season, team ORDER BY row_no) AS island
    FROM ({CURRENT_GAMES}) WHERE team != ''
)
GROUP BY player_id, season, team, island
"""

BATTER_SEASON_TOTALS = f"""
SELECT player_id, season, count(*) AS n_starts, sum(fantasy_score) AS total_score,
    avg(fantasy_score) AS mean_score, median(fantasy_score) AS median_score,
    stddev_samp(fantasy_score) AS sd_score,
    sum(h) FILTER (ab IS NOT NULL) / nullif(sum(ab), 0) AS bat_avg,
    sum(h + doubles + 2 * triples + 3 * hr) FILTER (ab IS NOT NULL) / nullif(sum(ab), 0) AS slg,
    rank() OVER (PARTITION BY season ORDER BY sum(fantasy_score) DESC) AS season_rank
FROM ({SCORED_STARTS}) WHERE fantasy_score IS NOT NULL GROUP BY player_id, season
"""

BATTER_RECENT_FORM = f"""
SELECT player_id, season, row_no, CAST(coalesce(len(history[-10:]), 0) AS INTEGER) AS n_previous,
    list_avg(history[-10:]) AS form_mean, list_max(history[-10:]) AS form_max, rest_days
FROM (
    SELECT *, CAST(game_date - lag(game_date) OVER log AS INTEGER) AS rest_days,
        list(fantasy_score) FILTER (fantasy_score IS NOT NULL)
            OVER (log ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS history
    FROM ({SCORED_STARTS}) WINDOW log AS (PARTITION BY player_id, season ORDER BY row_no)
)
"""

PLATOON_SPLITS = f"""
SELECT season, coalesce(hand, 'all') AS hand, coalesce(starter_hand, 'all') AS starter_hand,
    coalesce(venue, 'all') AS venue, count(*) AS n_starts, count(DISTINCT player_id) AS n_players,
    avg(fantasy_score) AS mean_score, stddev_samp(fantasy_score) AS sd_score
FROM (SELECT *, if(away = 1, 'away', 'home') AS venue FROM ({OPPOSING_STARTER_JOIN})) m
WHERE fantasy_score IS NOT NULL AND m.starter_hand IN ('L', 'R')
GROUP BY season, CUBE (m.hand, m.starter_hand, m.venue)
"""

STARTER_POINTS_ALLOWED = f"""
SELECT season, opp, starter_name, count(DISTINCT (team, team_row_no)) AS n_games,
    count(*) AS n_starts, avg(fantasy_score) AS mean_score,
    avg(fantasy_score) FILTER (hand = 'L') AS mean_vs_left,
    avg(fantasy_score) FILTER (hand = 'R') AS mean_vs_right,
    rank() OVER (PARTITION BY season ORDER BY round(avg(fantasy_score), 9) DESC) AS target_rank
FROM ({OPPOSING_STARTER_JOIN})
WHERE fantasy_score IS NOT NULL AND starter_name IS NOT NULL AND opp != ''
GROUP BY season, opp, starter_name
"""

ORDERED_STARTS = f"""
SELECT * REPLACE (CAST(bop AS INTEGER) AS bop) FROM ({SCORED_STARTS})
WHERE fantasy_score IS NOT NULL AND bop IN (1, 2, 3, 4, 5, 6, 7, 8, 9)
"""

BATTING_ORDER_RANK_TEST = f"""
WITH ranked AS (
    SELECT season, bop, count(*) OVER (PARTITION BY season, fantasy_score) AS tied,
        rank() OVER (PARTITION BY season ORDER BY fantasy_score) + (tied - 1) / 2 AS place,
        CAST(count(*) OVER (PARTITION BY season) AS DOUBLE) AS n
    FROM ({ORDERED_STARTS})
), places AS (
    SELECT season, bop, n, count(*) AS n_starts, avg(place) AS mean_rank,
        sum(tied * tied - 1) AS ties
    FROM ranked GROUP BY ALL
)
SELECT season, bop, n_starts, mean_rank,
    CASE WHEN count(*) OVER whole > 1 THEN
        12 / (n * (n + 1)) * sum(n_starts * pow(mean_rank - (n + 1) / 2, 2)) OVER whole
        / nullif(1 - sum(ties) OVER whole / (n * n * n - n), 0) END AS h_stat,
    CAST(count(*) OVER whole - 1 AS INTEGER) AS dof
FROM places WINDOW whole AS (PARTITION BY season)
"""

TEAMMATE_SCORE_CORRELATION = f"""
WITH starts AS (SELECT * FROM ({ORDERED_STARTS}) WHERE team != '' AND date_text != '')
SELECT season, a.bop AS bop_a, b.bop AS bop_b, count(*) AS n_pairs,
    {pearson_expr("a.fantasy_score", "b.fantasy_score")} AS correlation
FROM starts a JOIN starts b USING (season, team, date_text)
WHERE a.bop < b.bop AND a.player_id != b.player_id GROUP BY season, a.bop, b.bop
"""
