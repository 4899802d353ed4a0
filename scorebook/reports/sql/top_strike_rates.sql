SELECT batter,
    count(*) FILTER (coalesce(extras_wides, 0) <= 0) AS balls_faced,
    sum(runs_batter)::BIGINT AS runs_scored,
    sign(runs_scored) * ((20000 * abs(runs_scored) + balls_faced) // nullif(2 * balls_faced, 0)) / 100 AS strike_rate
FROM stored_innings
WHERE match_id IN (SELECT match_id FROM stored_matches WHERE date BETWEEN '2019-01-01' AND '2019-12-31')
GROUP BY batter
ORDER BY strike_rate DESC NULLS LAST, batter
LIMIT 10
