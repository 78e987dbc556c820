-- Rows of match 58115, recognised by number after trimming white space.
SELECT seq, arrival_ts, inning, team_name, over_num, batsman_name, bowler, non_striker, extra_type,
       extra_run, total_run, batsman_run, dismissal_kind, dismissed_player, fielders_name, match_id
FROM deliveries
WHERE regexp_matches(trim(match_id, E' \t\n\r\x0B\x0C'), '^[0-9]+$')
  AND TRY_CAST(trim(match_id, E' \t\n\r\x0B\x0C') AS DECIMAL(38, 0)) = 58115
