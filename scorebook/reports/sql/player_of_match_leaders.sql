WITH awarded AS (
    SELECT season, gender, unnest(list_distinct(player_of_match)) AS name, list_unique(player_of_match) AS winners
    FROM stored_matches
)
SELECT season, gender, name, count(*) AS awards, count(*) FILTER (winners > 1) AS shared_awards,
    rank() OVER (PARTITION BY season, gender ORDER BY count(*) DESC)::INT AS place
FROM awarded
WHERE name IS NOT NULL
GROUP BY season, gender, name
QUALIFY place <= 3
