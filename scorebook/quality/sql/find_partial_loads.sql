WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM stored_innings WHERE match_id = m.match_id) AS deliveries,
        (SELECT count(DISTINCT innings_number) FROM stored_innings WHERE match_id = m.match_id) AS innings_count,
        (SELECT count(DISTINCT player_id) FROM stored_match_players WHERE match_id = m.match_id) AS roster_players
    FROM stored_matches AS m
)
SELECT match_id,
    CASE WHEN deliveries = 0 AND roster_players = 0 THEN 'no_children'
        WHEN deliveries = 0 THEN 'no_deliveries'
        WHEN roster_players = 0 THEN 'no_roster'
        WHEN innings_count = 1 AND outcome_winner IS NOT NULL AND outcome_method IS NULL THEN 'one_innings'
    END AS problem,
    deliveries, innings_count, roster_players
FROM counted
WHERE problem IS NOT NULL
