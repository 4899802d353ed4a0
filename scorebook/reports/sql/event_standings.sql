WITH sides AS (
    SELECT *, unnest([team_1, team_2]) AS side
    FROM stored_matches
    WHERE event_name IS NOT NULL AND team_1 <> team_2
),
records AS (
    SELECT event_name, season, gender, side,
        count(*) AS played,
        count(*) FILTER (outcome_result IS NULL AND outcome_winner = side) AS won,
        count(outcome_result) AS shared,
        2 * won + shared AS points
    FROM sides
    GROUP BY event_name, season, gender, side
),
balls AS (
    SELECT *, coalesce(extras_wides, 0) <= 0 AND coalesce(extras_noballs, 0) <= 0 AS legal
    FROM stored_innings
    WHERE super_over IS NOT TRUE
),
rates AS (
    SELECT event_name, season, gender, side,
        6 * sum(runs_total) FILTER (team = side) / nullif(count(*) FILTER (legal AND team = side), 0)
            - 6 * sum(runs_total) FILTER (team <> side) / nullif(count(*) FILTER (legal AND team <> side), 0)
            AS net_run_rate
    FROM sides JOIN balls USING (match_id)
    WHERE outcome_result IS DISTINCT FROM 'no result'
    GROUP BY event_name, season, gender, side
)
SELECT event_name, season, gender, side AS team, played, won, shared, points, net_run_rate,
    rank() OVER (PARTITION BY event_name, season, gender ORDER BY points DESC)::INT AS place
FROM records LEFT JOIN rates USING (event_name, season, gender, side)
