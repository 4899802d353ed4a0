WITH orphans AS (
    SELECT 'stored_innings' AS child_table, 'match_id' AS column_name, match_id AS missing_value
    FROM stored_innings ANTI JOIN stored_matches USING (match_id)
    UNION ALL
    SELECT 'stored_match_players', 'match_id', match_id
    FROM stored_match_players ANTI JOIN stored_matches USING (match_id)
    UNION ALL
    SELECT 'stored_match_players', 'player_id', player_id
    FROM stored_match_players ANTI JOIN stored_players USING (player_id)
    UNION ALL
    SELECT 'stored_officials', 'match_id', match_id
    FROM stored_officials ANTI JOIN stored_matches USING (match_id)
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
