WITH bowled AS (
    SELECT match_id, innings_number, "over", balls_per_over,
        count(*) FILTER (coalesce(extras_wides, 0) <= 0 AND coalesce(extras_noballs, 0) <= 0) AS legal_balls,
        count(*) > count(DISTINCT ball) AS repeats,
        max("over") OVER (PARTITION BY match_id, innings_number) AS last_over
    FROM stored_innings JOIN stored_matches USING (match_id)
    GROUP BY match_id, innings_number, "over", balls_per_over
)
SELECT match_id, innings_number, "over", legal_balls, balls_per_over AS expected_balls,
    CASE WHEN repeats THEN 'repeated'
        WHEN legal_balls > balls_per_over THEN 'long'
        WHEN legal_balls < balls_per_over AND "over" < last_over THEN 'short'
    END AS problem
FROM bowled
WHERE problem IS NOT NULL
