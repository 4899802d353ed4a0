SELECT match_id, 'unusable_date' AS rule FROM stored_matches
WHERE NOT regexp_full_match(date, '\d{4}-\d{2}-\d{2}') OR date < '0001' OR try_cast(date AS DATE) IS NULL
UNION ALL
SELECT match_id, 'no_opponent' FROM stored_matches WHERE team_2 IN (team_1, 'unknown')
UNION ALL
SELECT match_id, 'winner_not_playing' FROM stored_matches WHERE outcome_winner <> team_1 AND outcome_winner <> team_2
UNION ALL
SELECT match_id, 'toss_winner_not_playing' FROM stored_matches WHERE toss_winner <> team_1 AND toss_winner <> team_2
UNION ALL
SELECT match_id, if(outcome_winner IS NULL, 'no_outcome', 'two_outcomes') FROM stored_matches
WHERE (outcome_winner IS NULL) = (outcome_result IS NULL)
