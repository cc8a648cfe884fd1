"""DuckDB SQL equivalents of the queries in `queries.search_logs`."""

from slatecraft.queries.common_sql import has_position_expr
from slatecraft.queries.searches_sql import INITIAL_STATE, POSITION_COUNTS, RUN_PLAYERS

ATTEMPTS = """
SELECT DISTINCT run_id, iter, ant, slate_id, picks, template_id, metric, cap,
    (SELECT list(slot ORDER BY slot) FROM lineup_slots s WHERE s.template_id = r.template_id)
        AS template,
    list_sort([pick.player_no FOR pick IN picks]) AS player_nos
FROM ant_lineups JOIN search_runs r USING (run_id, slate_id)
"""

PICKS = f"""
SELECT run_id, iter, ant, slate_id, template_id, cap, unnest(picks, recursive := true)
FROM ({ATTEMPTS})
"""

LINEUP_SCORES = f"""
WITH sums AS (
    SELECT run_id, iter, ant, count(*) AS n, sum(metric_value) AS total, sum(salary) AS cost
    FROM ({PICKS}) JOIN ({RUN_PLAYERS}) USING (run_id, player_no) GROUP BY ALL
)
SELECT run_id, iter, ant, slate_id, CAST(coalesce(len(picks), 0) AS INTEGER) AS n_picks,
    coalesce(n = len(picks) AND n = len(template), false) AS complete,
    if(complete, round(total, 6), 0) AS score,
    CAST(if(complete, cost, 0) AS DECIMAL(18, 2)) AS salary
FROM ({ATTEMPTS}) LEFT JOIN sums USING (run_id, iter, ant)
"""

RECORD_LINEUPS = f"""
SELECT run_id, iter, ant,
    CAST(row_number() OVER (PARTITION BY run_id ORDER BY iter, ant) AS INTEGER) AS record_no,
    score, previous_best
FROM (
    SELECT *, greatest(0, max(score) OVER (PARTITION BY run_id ORDER BY iter, ant
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS previous_best
    FROM ({LINEUP_SCORES})
)
WHERE score > previous_best
"""

SEARCH_HISTORY = f"""
SELECT run_id, iter, count(*) AS n_ants, count(*) FILTER (complete) AS n_complete,
    avg(score) FILTER (complete) AS mean_score, max(score) AS iter_best,
    greatest(0, max(max(score)) OVER (PARTITION BY run_id ORDER BY iter)) AS best_so_far
FROM ({LINEUP_SCORES}) GROUP BY run_id, iter
"""

COMPLETE_LINEUPS = f"""
SELECT * FROM ({LINEUP_SCORES}) JOIN ({ATTEMPTS}) USING (run_id, iter, ant, slate_id) WHERE complete
"""

LINEUP_MEMBERS = f"""
SELECT slate_id, metric, run_id, iter, ant, score, unnest(list_distinct(player_nos)) AS player_no
FROM ({COMPLETE_LINEUPS})
"""

PHEROMONE_REPLAY = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT run_id, iter, row_number() OVER (PARTITION BY run_id ORDER BY iter) AS step
    FROM ({ATTEMPTS}) GROUP BY run_id, iter
), visits AS MATERIALIZED (
    SELECT run_id, iter, player_no, sum(m.score) AS total, count(record_no) AS boosts
    FROM ({LINEUP_MEMBERS}) m LEFT JOIN ({RECORD_LINEUPS}) USING (run_id, iter, ant) GROUP BY ALL
), state AS (
    SELECT run_id, player_no, position_count, evaporation_rate,
        position_count / (q * n_slots * ant_count * if({has_position_expr("position", "'OF'")}, 3, 1)
            * if({has_position_expr("position", "'SP'")}, 2, 1)) AS share,
        pheromone, CAST(0 AS BIGINT) AS done
    FROM ({INITIAL_STATE}) JOIN ({RUN_PLAYERS}) USING (run_id, player_no)
    JOIN search_runs USING (run_id)
    JOIN (SELECT run_id, ant_count, sum(n_slots) AS n_slots FROM ({POSITION_COUNTS}) GROUP BY ALL)
        USING (run_id)
    WHERE q > 0
    UNION ALL
    SELECT s.run_id, s.player_no, position_count, evaporation_rate, share,
        (pheromone * pow(2, coalesce(boosts, 0)) + coalesce(total, 0) * share)
            * (1 - evaporation_rate),
        step
    FROM state s JOIN steps ON steps.run_id = s.run_id AND step = done + 1
    LEFT JOIN visits v ON v.run_id = s.run_id AND v.iter = steps.iter AND v.player_no = s.player_no
)
SELECT run_id, player_no, position_count, arg_max(pheromone, done) AS pheromone
FROM state WHERE done > 0 GROUP BY ALL
"""

WINNERS = f"""
SELECT * FROM ({COMPLETE_LINEUPS}) WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY score DESC, iter, ant) = 1
"""

BEST_LINEUPS = f"""
SELECT run_id,
    CAST(row_number() OVER (PARTITION BY run_id ORDER BY
        list_position(['SP', 'C', '1B', '2B', '3B', 'SS', 'OF'], s.position) NULLS LAST,
        player_no, slot NULLS LAST) AS INTEGER) AS line_no,
    iter, ant, score, slot, s.position AS slot_position, player_no, name, team, p.salary,
    metric_value
FROM (SELECT *, unnest(picks, recursive := true) FROM ({WINNERS}))
LEFT JOIN lineup_slots s USING (template_id, slot)
JOIN ({RUN_PLAYERS}) p USING (run_id, player_no)
"""

LINEUP_NAMES_EXPORT = rf"""
SELECT run_id,
    string_agg(regexp_replace(coalesce(name, ''), '[\r\n]', '', 'g'), ',' ORDER BY line_no) AS line
FROM ({BEST_LINEUPS}) GROUP BY run_id
"""

# Materialize `colonies`: when it is inlined, DuckDB 2.0 intermittently fails an internal
# assertion in a hash join.
PENDING_RUNS = f"""
WITH logged AS ({ATTEMPTS}),
colonies AS MATERIALIZED (SELECT DISTINCT run_id, ant_count FROM ({POSITION_COUNTS})),
due AS (
    SELECT run_id, slate_id, iter, unnest(range(ant_count)) AS ant
    FROM (SELECT *, unnest(range(iters)) AS iter FROM search_runs JOIN colonies USING (run_id))
), gaps AS (
    SELECT run_id, slate_id, CAST(min(iter) AS INTEGER) AS next_iter
    FROM due ANTI JOIN logged USING (run_id, iter, ant) GROUP BY ALL
)
SELECT run_id, slate_id, if(count(ant) = 0, 'new', 'stopped') AS status, next_iter,
    count(ant) AS n_logged
FROM gaps LEFT JOIN logged USING (run_id, slate_id) GROUP BY run_id, slate_id, next_iter
"""

LINEUP_AUDIT = f"""
WITH picks AS (
    SELECT k.*, p.player_no IS NOT NULL AS is_known, p.position, p.salary, s.position AS wanted
    FROM ({PICKS}) k
    LEFT JOIN pool_players p ON p.slate_id = k.slate_id AND p.player_no = k.player_no
    LEFT JOIN lineup_slots s ON s.template_id = k.template_id AND s.slot = k.slot
)
SELECT run_id, iter, ant, 'slots' AS rule FROM ({ATTEMPTS})
WHERE len(picks) > 0 AND list_sort([pick.slot FOR pick IN picks]) IS DISTINCT FROM template
UNION SELECT run_id, iter, ant, 'unknown_player' FROM picks WHERE NOT is_known
UNION SELECT run_id, iter, ant, 'repeated_player' FROM picks
GROUP BY run_id, iter, ant HAVING count(player_no) > count(DISTINCT player_no)
UNION SELECT run_id, iter, ant, 'position' FROM picks
WHERE is_known AND wanted IS NOT NULL AND NOT {has_position_expr("position", "wanted")}
UNION SELECT run_id, iter, ant, 'cap' FROM picks
GROUP BY run_id, iter, ant, cap HAVING sum(salary) > cap
"""

ALPHA_LEADERBOARD = f"""
SELECT alpha, count(*) AS n_runs, count(*) FILTER (score = top) AS n_wins,
    avg(score / top) AS mean_ratio, avg(iter) AS mean_best_iter
FROM (
    SELECT alpha, iter, score, max(score) OVER sweep AS top
    FROM (SELECT run_id, iter, score FROM ({WINNERS})) JOIN search_runs USING (run_id)
    WINDOW sweep AS (
        PARTITION BY slate_id, template_id, metric, beta, evaporation_rate, iters, cap, q)
    QUALIFY count(DISTINCT alpha) OVER sweep >= 2
)
GROUP BY alpha
"""

RANKED_LINEUPS = f"""
SELECT slate_id,
    CAST(row_number() OVER (PARTITION BY slate_id ORDER BY max(score) DESC, salary, player_nos)
        AS INTEGER) AS place,
    player_nos, max(score) AS score, salary, count(*) AS n_ants
FROM ({COMPLETE_LINEUPS}) ANTI JOIN ({LINEUP_AUDIT}) USING (run_id, iter, ant)
WHERE metric = 'proj_points' AND cap = 50000
GROUP BY slate_id, player_nos, salary
"""

TOP_DISTINCT_LINEUPS = f"SELECT * FROM ({RANKED_LINEUPS}) WHERE place <= 20"

DIVERSE_LINEUP_PORTFOLIO = f"""
WITH RECURSIVE ranked AS MATERIALIZED ({RANKED_LINEUPS}), entries AS (
    SELECT slate_id, 1 AS entry_no, place, 0 AS max_shared, [player_nos] AS chosen
    FROM ranked WHERE place = 1
    UNION ALL
    SELECT slate_id, entry_no + 1, min(place), arg_min(shared, place),
        list_append(chosen, arg_min(player_nos, place))
    FROM (
        SELECT slate_id, entry_no, chosen, r.place, player_nos,
            list_max([len(list_intersect(other, player_nos)) FOR other IN chosen]) AS shared
        FROM entries e JOIN ranked r USING (slate_id) WHERE entry_no < 5 AND r.place > e.place
    )
    WHERE shared <= 6 GROUP BY slate_id, entry_no, chosen
)
SELECT slate_id, entry_no, player_nos, score, salary, max_shared
FROM entries JOIN ranked USING (slate_id, place)
"""

LATE_SWAP_OPTIONS = f"""
WITH lines AS (
    SELECT *, sum(salary) OVER run - salary AS others, list(player_no) OVER run AS lineup
    FROM ({BEST_LINEUPS}) WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, line_no,
    CAST(row_number() OVER (PARTITION BY run_id, line_no
        ORDER BY p.metric_value DESC, p.salary, p.player_no) AS INTEGER) AS place,
    l.player_no AS out_player_no, p.player_no, p.salary, p.metric_value
FROM lines l JOIN search_runs USING (run_id) JOIN ({RUN_PLAYERS}) p USING (run_id)
WHERE {has_position_expr("p.position", "slot_position")} AND NOT list_contains(lineup, p.player_no)
    AND p.salary <= cap - others
QUALIFY place <= 3
"""

POINTS_MEMBERS = f"""
SELECT *, count(DISTINCT (run_id, iter, ant)) OVER (PARTITION BY slate_id) AS n_all
FROM ({LINEUP_MEMBERS}) WHERE metric = 'proj_points'
"""

PLAYER_EXPOSURE = f"""
WITH members AS ({POINTS_MEMBERS})
SELECT slate_id, player_no, count(run_id) AS n_lineups, count(DISTINCT run_id) AS n_runs,
    count(run_id) / s.n_all AS share, avg(score) AS mean_score, max(score) AS best_score
FROM pool_players JOIN (SELECT DISTINCT slate_id, n_all FROM members) s USING (slate_id)
LEFT JOIN members USING (slate_id, player_no)
GROUP BY slate_id, player_no, s.n_all
"""

FREQUENT_PLAYER_SETS = f"""
WITH RECURSIVE members AS MATERIALIZED (
    SELECT * FROM ({POINTS_MEMBERS})
    QUALIFY 10 * count(*) OVER (PARTITION BY slate_id, player_no) >= n_all
), subsets AS (
    SELECT slate_id, n_all, run_id, iter, ant, [player_no] AS player_nos FROM members
    UNION ALL
    SELECT s.slate_id, s.n_all, run_id, iter, ant, list_append(player_nos, player_no)
    FROM subsets s JOIN members USING (run_id, iter, ant)
    WHERE len(player_nos) < 4 AND player_no > player_nos[-1]
)
SELECT slate_id, player_nos, CAST(len(player_nos) AS INTEGER) AS set_size, count(*) AS n_lineups,
    count(*) / n_all AS share
FROM subsets WHERE len(player_nos) >= 2
GROUP BY slate_id, player_nos, n_all HAVING count(*) >= 20 AND 10 * count(*) >= n_all
"""
