WITH all_keys AS (
    SELECT 'stored_matches' AS table_name, [match_id] AS parts FROM stored_matches
    UNION ALL SELECT 'stored_innings', [innings_id::VARCHAR] FROM stored_innings
    UNION ALL SELECT 'stored_players', [player_id] FROM stored_players
    UNION ALL SELECT 'stored_match_players', [match_id, player_id] FROM stored_match_players
    UNION ALL SELECT 'stored_officials', [match_id, official_name, role] FROM stored_officials
)
SELECT table_name, parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3, count(*) AS row_count,
    list_count(parts) < len(parts) AS has_null
FROM all_keys
GROUP BY table_name, parts
HAVING row_count > 1 OR has_null
