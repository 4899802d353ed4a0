WITH filled AS (
    SELECT 'stored_matches' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM (
        SELECT match_id, gender, match_type, season, team_type, team_1, team_2, toss_winner, toss_decision
        FROM stored_matches
    )
    UNION ALL BY NAME
    SELECT 'stored_innings' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM (
        SELECT innings_id, team, batter, bowler, non_striker
        FROM stored_innings
    )
    UNION ALL BY NAME
    SELECT 'stored_players' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM (
        SELECT player_id, player_name
        FROM stored_players
    )
    UNION ALL BY NAME
    SELECT 'stored_match_players' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM (
        SELECT match_id, player_id, team
        FROM stored_match_players
    )
    UNION ALL BY NAME
    SELECT 'stored_officials' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM (
        SELECT match_id, official_name, role
        FROM stored_officials
    )
)
SELECT table_name, column_name, total_rows, total_rows - filled_rows AS null_rows
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled_rows)
