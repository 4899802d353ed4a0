SELECT match_id, innings_number, arg_min(team, innings_id) AS team,
    sum(runs_total)::BIGINT AS runs,
    sum(runs_extras)::BIGINT AS extras,
    count(*) FILTER (wicket_type NOT IN ('retired hurt', 'retired not out')) AS wickets,
    count(*) FILTER (coalesce(extras_wides, 0) <= 0 AND coalesce(extras_noballs, 0) <= 0) AS legal_balls,
    6 * runs / nullif(legal_balls, 0) AS run_rate,
    bool_or(super_over IS TRUE) AS is_super_over
FROM stored_innings
GROUP BY match_id, innings_number
