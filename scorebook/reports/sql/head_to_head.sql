WITH pairs AS (
    SELECT *, least(team_1, team_2) AS team_a, greatest(team_1, team_2) AS team_b,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001' THEN try_cast(date AS DATE) END AS day
    FROM stored_matches
    WHERE team_1 <> team_2
)
SELECT gender, team_a, team_b,
    count(*) AS played,
    count(*) FILTER (outcome_result IS NULL AND outcome_winner = team_a) AS wins_a,
    count(*) FILTER (outcome_result IS NULL AND outcome_winner = team_b) AS wins_b,
    count(*) FILTER (outcome_result = 'tie') AS tied,
    played - wins_a - wins_b - tied AS other,
    max(date) FILTER (day IS NOT NULL) AS last_date
FROM pairs
GROUP BY gender, team_a, team_b
