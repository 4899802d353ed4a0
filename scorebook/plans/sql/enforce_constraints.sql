WITH children AS (
    SELECT 'innings' AS table_name, match_id, innings_id::VARCHAR AS item, team AS detail, created_at
    FROM stored_innings
    UNION ALL SELECT 'match_players', match_id, player_id, team, created_at FROM stored_match_players
    UNION ALL SELECT 'officials', match_id, official_name, role, created_at FROM stored_officials
), judged AS (
    SELECT *, CASE
        WHEN item IS NULL OR detail IS NULL THEN 'null_value'
        WHEN match_id NOT IN (SELECT match_id FROM stored_matches) THEN 'missing_match'
        WHEN table_name = 'match_players' AND item NOT IN (SELECT player_id FROM stored_players) THEN 'missing_player'
    END AS fault
    FROM children
)
SELECT table_name, match_id, item, detail, coalesce(fault, 'repeated_key') AS reason
FROM judged
QUALIFY fault IS NOT NULL OR 1 < row_number() OVER (
    PARTITION BY table_name, fault, match_id, item, if(table_name = 'officials', detail, '')
    ORDER BY created_at, detail)
