WITH names AS (
    SELECT match_id, name, count(DISTINCT innings_id) AS deliveries
    FROM (SELECT match_id, innings_id, unnest([batter, bowler, non_striker]) AS name FROM stored_innings)
    GROUP BY match_id, name
),
rostered AS (
    SELECT match_id, player_name AS name, player_id FROM stored_match_players JOIN stored_players USING (player_id)
)
SELECT match_id, name, count(DISTINCT player_id) AS candidates, deliveries
FROM names LEFT JOIN rostered USING (match_id, name)
GROUP BY match_id, name, deliveries
HAVING candidates <> 1
