WITH at_crease AS (
    SELECT *, unnest([batter, non_striker]) AS name, unnest([0, 1]) AS crease_end FROM stored_innings
),
cards AS (
    SELECT match_id, innings_number, name,
        row_number() OVER (
            PARTITION BY match_id, innings_number ORDER BY min(2 * innings_id::HUGEINT + crease_end)
        )::INT AS batting_order,
        coalesce(sum(runs_batter) FILTER (crease_end = 0), 0)::BIGINT AS runs,
        count(*) FILTER (crease_end = 0 AND coalesce(extras_wides, 0) <= 0) AS balls_faced,
        count(*) FILTER (crease_end = 0 AND runs_batter = 4 AND runs_non_boundary IS NOT TRUE) AS fours,
        count(*) FILTER (crease_end = 0 AND runs_batter = 6 AND runs_non_boundary IS NOT TRUE) AS sixes
    FROM at_crease
    GROUP BY match_id, innings_number, name
),
exits AS (
    SELECT match_id, innings_number, player_out AS name, arg_max(wicket_type, innings_id) AS kind
    FROM stored_innings
    WHERE wicket_type IS NOT NULL
    GROUP BY match_id, innings_number, player_out
)
SELECT cards.*, coalesce(kind, 'not out') AS how_out
FROM cards LEFT JOIN exits USING (match_id, innings_number, name)
