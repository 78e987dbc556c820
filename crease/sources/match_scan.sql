-- Second-innings rows of match '58115' (exact text), ranked by seq.
SELECT ROW_NUMBER() OVER (ORDER BY seq) AS row_no, seq, arrival_ts, inning, team_name, over_num,
       batsman_name, bowler, non_striker, extra_type, extra_run, total_run, batsman_run, dismissal_kind,
       dismissed_player, fielders_name, match_id
FROM deliveries WHERE match_id = '58115' AND inning = 2
