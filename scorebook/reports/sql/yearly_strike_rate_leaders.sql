WITH days AS (
    SELECT match_id, gender, match_type,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001' THEN try_cast(date AS DATE) END AS day
    FROM stored_matches
),
batters AS (
    SELECT year(day)::INT AS year, gender, match_type, batter,
        count(*) FILTER (coalesce(extras_wides, 0) <= 0) AS balls_faced,
        sum(runs_batter)::BIGINT AS runs_scored
    FROM stored_innings JOIN days USING (match_id)
    WHERE super_over IS NOT TRUE AND day IS NOT NULL
    GROUP BY ALL
)
SELECT year, gender, match_type,
    row_number() OVER (PARTITION BY year, gender, match_type ORDER BY runs_scored / balls_faced DESC, batter)::INT
        AS place,
    batter, balls_faced, runs_scored, 100 * runs_scored / balls_faced AS strike_rate
FROM batters
WHERE balls_faced >= 60
QUALIFY place <= 10
