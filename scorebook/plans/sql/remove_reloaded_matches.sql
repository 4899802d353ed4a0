WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM stored_innings WHERE match_id = m.match_id) AS deliveries_removed,
        (SELECT count(*) FROM stored_match_players WHERE match_id = m.match_id) AS roster_rows_removed,
        (SELECT count(*) FROM stored_officials WHERE match_id = m.match_id) AS official_rows_removed
    FROM stored_matches AS m
)
SELECT match_id, first_value(match_id) OVER copies AS kept_match_id,
    deliveries_removed, roster_rows_removed, official_rows_removed
FROM counted
WINDOW copies AS (
    PARTITION BY balls_per_over, city, date, event_name, event_match_number, event_group, event_stage, gender,
        match_type, match_type_number, outcome_winner, outcome_by, outcome_method, outcome_result, outcome_eliminator,
        overs, player_of_match, season, team_type, team_1, team_2, toss_winner, toss_decision, toss_uncontested, venue
    ORDER BY deliveries_removed DESC, created_at, match_id
)
QUALIFY match_id <> kept_match_id
