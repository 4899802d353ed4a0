SELECT gender, match_type, toss_decision,
    count(*) AS total_matches,
    count(*) FILTER (outcome_winner = toss_winner) AS toss_winner_wins,
    toss_winner_wins / total_matches AS win_share
FROM stored_matches
WHERE outcome_result IS NULL AND NOT contains(coalesce(outcome_method, ''), 'D/L')
    AND outcome_winner IS NOT NULL AND toss_uncontested IS NOT TRUE
GROUP BY gender, match_type, toss_decision
