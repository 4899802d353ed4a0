WITH bowled AS (
    SELECT match_id, innings_number, bowler, "over", balls_per_over,
        count(*) FILTER (coalesce(extras_wides, 0) <= 0 AND coalesce(extras_noballs, 0) <= 0) AS balls,
        sum(runs_batter::BIGINT + coalesce(extras_wides, 0) + coalesce(extras_noballs, 0)) AS runs,
        count(*) FILTER (wicket_type IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket'))
            AS taken
    FROM stored_innings JOIN stored_matches USING (match_id)
    GROUP BY ALL
)
SELECT match_id, innings_number, bowler,
    sum(balls)::BIGINT AS legal_balls,
    sum(runs)::BIGINT AS runs_conceded,
    sum(taken)::BIGINT AS wickets,
    count(*) FILTER (balls >= balls_per_over AND runs = 0) AS maidens,
    6 * runs_conceded / nullif(legal_balls, 0) AS economy
FROM bowled
GROUP BY match_id, innings_number, bowler
