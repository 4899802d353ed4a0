WITH sides AS (
    SELECT *, unnest(list_distinct([team_1, team_2])) AS team,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001' THEN try_cast(date AS DATE) END AS day
    FROM stored_matches
    WHERE outcome_result IS DISTINCT FROM 'no result'
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY gender, team ORDER BY date, match_id) AS number,
        count(*) OVER (PARTITION BY gender, team) AS played
    FROM sides
    WHERE day IS NOT NULL
),
victories AS (
    SELECT *, number - row_number() OVER (PARTITION BY gender, team ORDER BY number) AS streak
    FROM numbered
    WHERE outcome_result IS NULL AND outcome_winner = team
)
SELECT gender, team, count(*) AS wins, min(date) AS first_date, max(date) AS last_date,
    bool_or(number = played) AS ongoing
FROM victories
GROUP BY gender, team, streak
QUALIFY row_number() OVER (PARTITION BY gender, team ORDER BY wins DESC, streak) = 1
