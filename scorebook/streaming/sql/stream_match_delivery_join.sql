SELECT innings_id, match_id, batter, runs_total, date, gender
FROM stored_innings JOIN stored_matches USING (match_id)
WHERE abs(epoch_us(stored_innings.created_at) - epoch_us(stored_matches.created_at)) <= 3600 * 1000000::BIGINT
