WITH days AS (
    SELECT match_id,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001' THEN try_cast(date AS DATE) END AS day
    FROM stored_matches
)
SELECT year(day)::INT AS year, batter,
    count(*) FILTER (coalesce(extras_wides, 0) <= 0) AS balls_faced,
    sum(runs_batter)::BIGINT AS runs_scored,
    sign(runs_scored) * ((20000 * abs(runs_scored) + balls_faced) // nullif(2 * balls_faced, 0)) / 100 AS strike_rate
FROM stored_innings JOIN days USING (match_id)
GROUP BY 1, 2
