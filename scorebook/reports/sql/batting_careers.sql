WITH balls AS (
    SELECT * FROM stored_innings JOIN stored_matches USING (match_id) WHERE super_over IS NOT TRUE
),
scores AS (
    SELECT match_type, batter, match_id, innings_number, sum(runs_batter)::BIGINT AS score FROM balls GROUP BY ALL
),
careers AS (
    SELECT match_type, batter, count(*) AS innings_batted, sum(score)::BIGINT AS runs, max(score) AS best_score,
        count(*) FILTER (score BETWEEN 50 AND 99) AS fifties, count(*) FILTER (score >= 100) AS hundreds
    FROM scores
    GROUP BY ALL
),
exits AS (
    SELECT match_type, player_out AS batter, count(*) AS times_out
    FROM balls
    WHERE wicket_type NOT IN ('retired hurt', 'retired not out')
    GROUP BY match_type, player_out
)
SELECT careers.*, coalesce(times_out, 0) AS dismissals, runs / times_out AS average
FROM careers LEFT JOIN exits USING (match_type, batter)
