"""A season overview in Spark SQL, as an example of ad-hoc SQL over all five tables."""

SEASON_OVERVIEW_SQL = """
WITH play AS (
    SELECT season, gender, count(*) AS match_count, sum(balls) AS deliveries
    FROM matches
    LEFT JOIN (SELECT match_id, count(*) AS balls FROM innings GROUP BY match_id) USING (match_id)
    GROUP BY season, gender
),
squads AS (
    SELECT season, gender, count(*) AS player_count, count_if(unregistered) AS unregistered_players
    FROM (SELECT DISTINCT season, gender, player_id FROM match_players JOIN matches USING (match_id))
    LEFT JOIN (SELECT player_id, coalesce(registry_id, '') = '' AS unregistered FROM players) USING (player_id)
    GROUP BY season, gender
),
panels AS (
    SELECT season, gender, count(DISTINCT official_name) AS official_count
    FROM officials JOIN matches USING (match_id)
    GROUP BY season, gender
)
SELECT
    season,
    gender,
    match_count,
    coalesce(deliveries, 0) AS deliveries,
    coalesce(player_count, 0) AS player_count,
    coalesce(unregistered_players, 0) AS unregistered_players,
    coalesce(official_count, 0) AS official_count
FROM play
LEFT JOIN squads USING (season, gender)
LEFT JOIN panels USING (season, gender)
"""
