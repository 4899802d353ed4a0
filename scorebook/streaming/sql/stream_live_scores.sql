WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, innings_number ORDER BY innings_id DESC) AS age
    FROM stored_innings
)
SELECT match_id, innings_number, arg_min(team, age) AS team,
    sum(runs_total)::BIGINT AS runs,
    count(*) FILTER (wicket_type NOT IN ('retired hurt', 'retired not out')) AS wickets,
    count(*) FILTER (coalesce(extras_wides, 0) <= 0 AND coalesce(extras_noballs, 0) <= 0) AS legal_balls,
    arg_min("over", age) AS last_over, arg_min(ball, age) AS last_ball,
    arg_min(batter, age) AS last_batter, arg_min(bowler, age) AS last_bowler,
    (sum(runs_total) FILTER (age <= 12))::BIGINT AS recent_runs
FROM aged
GROUP BY match_id, innings_number
