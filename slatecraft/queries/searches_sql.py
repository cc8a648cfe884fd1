"""DuckDB SQL equivalents of the queries in `queries.searches` that use no random sampling."""

from slatecraft.queries.common_sql import has_position_expr

RUN_PLAYERS = """
SELECT r.run_id, p.*,
    CASE r.metric WHEN 'proj_points' THEN p.proj_points WHEN 'woba' THEN p.woba END AS metric_value
FROM search_runs r JOIN pool_players p USING (slate_id)
WHERE p.salary IS NOT NULL AND isfinite(metric_value)
"""

TEMPLATE_POSITIONS = """
SELECT template_id, position, count(*) AS n_slots FROM lineup_slots GROUP BY ALL
"""

POSITION_COUNTS = f"""
SELECT r.run_id, t.position, t.n_slots, count(p.player_no) AS n_players,
    max(count(p.player_no)) OVER (PARTITION BY r.run_id) AS ant_count
FROM search_runs r JOIN ({TEMPLATE_POSITIONS}) t USING (template_id)
LEFT JOIN ({RUN_PLAYERS}) p ON p.run_id = r.run_id AND {has_position_expr("p.position", "t.position")}
GROUP BY r.run_id, t.position, t.n_slots
"""

SELECTION_PROBABILITIES = f"""
SELECT *, weight / sum(weight) OVER (PARTITION BY run_id, position) AS probability
FROM (
    SELECT r.run_id, t.position, p.player_no,
        pow(10, alpha) + pow(greatest(metric_value, 0), beta) AS weight
    FROM search_runs r JOIN ({TEMPLATE_POSITIONS}) t USING (template_id)
    JOIN ({RUN_PLAYERS}) p ON p.run_id = r.run_id
    WHERE {has_position_expr("p.position", "t.position")} AND p.salary <= r.cap
)
"""

INITIAL_STATE = f"""
WITH counts AS ({POSITION_COUNTS}),
colonies AS (SELECT DISTINCT run_id, ant_count FROM counts WHERE ant_count > 0)
SELECT p.run_id, p.player_no,
    coalesce(c.n_players, max(c.n_players) OVER (PARTITION BY p.run_id), colonies.ant_count)
        AS position_count,
    CAST(10 AS DOUBLE) AS pheromone
FROM ({RUN_PLAYERS}) p JOIN colonies USING (run_id)
LEFT JOIN counts c ON c.run_id = p.run_id AND c.position = p.position
"""
