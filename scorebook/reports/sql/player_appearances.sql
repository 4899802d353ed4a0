WITH selections AS (
    SELECT DISTINCT match_id, player_id, team FROM stored_match_players WHERE team IS NOT NULL
),
days AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001' THEN try_cast(date AS DATE) END AS day
    FROM stored_matches
)
SELECT player_id, team, player_name, count(*) AS match_count,
    count(*) FILTER (outcome_result IS NULL AND outcome_winner = team) AS wins,
    min(date) FILTER (day IS NOT NULL) AS first_date,
    max(date) FILTER (day IS NOT NULL) AS last_date
FROM selections JOIN days USING (match_id) LEFT JOIN stored_players USING (player_id)
GROUP BY player_id, team, player_name
