WITH spells AS (
    SELECT match_type, bowler, match_id, innings_number,
        count(*) FILTER (coalesce(extras_wides, 0) <= 0 AND coalesce(extras_noballs, 0) <= 0) AS balls,
        sum(runs_batter::BIGINT + coalesce(extras_wides, 0) + coalesce(extras_noballs, 0))::BIGINT AS runs,
        count(*) FILTER (wicket_type IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket'))
            AS taken
    FROM stored_innings JOIN stored_matches USING (match_id)
    WHERE super_over IS NOT TRUE
    GROUP BY ALL
)
SELECT match_type, bowler,
    sum(balls)::BIGINT AS legal_balls,
    sum(runs)::BIGINT AS runs_conceded,
    sum(taken)::BIGINT AS wickets,
    runs_conceded / nullif(wickets, 0) AS average,
    6 * runs_conceded / nullif(legal_balls, 0) AS economy,
    max(taken) AS best_wickets,
    first(runs ORDER BY taken DESC, runs) AS best_runs
FROM spells
GROUP BY match_type, bowler
