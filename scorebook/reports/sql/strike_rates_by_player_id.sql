WITH credited AS (
    SELECT match_id, team, player_name AS batter, min(player_id) AS player_id
    FROM stored_match_players JOIN stored_players USING (player_id)
    GROUP BY match_id, team, player_name
    HAVING count(DISTINCT player_id) = 1
)
SELECT player_id, batter AS player_name, count(DISTINCT match_id) AS match_count,
    count(*) FILTER (coalesce(extras_wides, 0) <= 0) AS balls_faced,
    sum(runs_batter)::BIGINT AS runs_scored,
    100 * runs_scored / nullif(balls_faced, 0) AS strike_rate
FROM stored_innings JOIN credited USING (match_id, team, batter)
GROUP BY player_id, batter
