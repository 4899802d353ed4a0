WITH meetings AS (
    SELECT batter, bowler, count(DISTINCT match_id) AS match_count,
        count(*) FILTER (coalesce(extras_wides, 0) <= 0) AS balls_faced,
        sum(runs_batter)::BIGINT AS runs,
        count(*) FILTER (
            player_out = batter
            AND wicket_type IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')
        ) AS dismissals
    FROM stored_innings
    GROUP BY batter, bowler
)
SELECT *, 100 * runs / nullif(balls_faced, 0) AS strike_rate,
    100 * sum(runs) OVER career / nullif(sum(balls_faced) OVER career, 0) AS batter_strike_rate
FROM meetings
WINDOW career AS (PARTITION BY batter)
