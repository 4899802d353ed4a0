WITH balls AS (
    SELECT *, [0, extras_byes, extras_legbyes, extras_noballs, extras_penalty, extras_wides] AS extras
    FROM stored_innings
)
SELECT innings_id, 'total_mismatch' AS rule, match_id FROM balls WHERE runs_total <> runs_batter::BIGINT + runs_extras
UNION ALL
SELECT innings_id, 'extras_mismatch', match_id FROM balls WHERE runs_extras <> list_sum(extras)
UNION ALL
SELECT innings_id, 'negative_runs', match_id FROM balls
WHERE least(runs_batter, runs_extras, runs_total, list_min(extras)) < 0
UNION ALL
SELECT innings_id, 'unknown_player_out', match_id FROM balls WHERE player_out <> batter AND player_out <> non_striker
