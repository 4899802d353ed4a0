WITH items AS (
    SELECT match_id, 'match' AS kind, NULL AS name FROM stored_matches
    UNION ALL SELECT match_id, 'delivery', NULL FROM stored_innings
    UNION ALL SELECT match_id, 'player', player_id FROM stored_match_players
    UNION ALL SELECT match_id, 'official', official_name FROM stored_officials
    UNION ALL
    SELECT match_id, 'unregistered', player_id
    FROM stored_match_players JOIN stored_players USING (player_id)
    WHERE registry_id IS NULL OR registry_id = ''
)
SELECT season, gender,
    count(*) FILTER (kind = 'match') AS match_count,
    count(*) FILTER (kind = 'delivery') AS deliveries,
    count(DISTINCT name) FILTER (kind = 'player') AS player_count,
    count(DISTINCT name) FILTER (kind = 'unregistered') AS unregistered_players,
    count(DISTINCT name) FILTER (kind = 'official') AS official_count
FROM items JOIN stored_matches USING (match_id)
GROUP BY season, gender
