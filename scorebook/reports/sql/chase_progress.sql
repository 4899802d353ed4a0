WITH targets AS (
    SELECT match_id, sum(runs_total) + 1 AS target FROM stored_innings WHERE innings_number = 1 GROUP BY match_id
),
states AS (
    SELECT innings_id, match_id,
        (target - sum(runs_total) OVER so_far)::BIGINT AS runs_needed,
        overs::BIGINT * balls_per_over
            - count(*) FILTER (coalesce(extras_wides, 0) <= 0 AND coalesce(extras_noballs, 0) <= 0) OVER so_far
            AS balls_left,
        10 - count(*) FILTER (wicket_type NOT IN ('retired hurt', 'retired not out')) OVER so_far AS wickets_left
    FROM stored_innings JOIN stored_matches USING (match_id) JOIN targets USING (match_id)
    WHERE innings_number = 2 AND overs IS NOT NULL AND outcome_method IS NULL
    WINDOW so_far AS (PARTITION BY match_id ORDER BY innings_id)
)
SELECT *, CASE WHEN runs_needed > 0 AND balls_left > 0 THEN 6 * runs_needed / balls_left END AS required_rate
FROM states
