WITH first_innings AS (
    SELECT match_id, sum(runs_total)::BIGINT AS total, arg_min(team, innings_id) AS team
    FROM stored_innings
    WHERE innings_number = 1
    GROUP BY match_id
)
SELECT venue, gender, match_type, count(*) AS match_count, avg(total) AS mean_total,
    median(total::DOUBLE) AS median_total, max(total) AS highest_total,
    count(*) FILTER (outcome_winner = team) AS bat_first_wins
FROM stored_matches JOIN first_innings USING (match_id)
WHERE venue IS NOT NULL AND outcome_result IS NULL AND outcome_method IS NULL
GROUP BY venue, gender, match_type
