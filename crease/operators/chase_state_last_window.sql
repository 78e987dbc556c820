-- Chase state whose target is the latest 10-second first-innings window ending by each arrival.
WITH valid AS (
    SELECT * FROM deliveries
    WHERE inning IS NOT NULL AND team_name IS NOT NULL AND over_num IS NOT NULL
      AND batsman_name IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
      AND extra_type IS NOT NULL AND extra_run IS NOT NULL AND total_run IS NOT NULL
      AND batsman_run IS NOT NULL AND dismissal_kind IS NOT NULL
      AND dismissed_player IS NOT NULL AND fielders_name IS NOT NULL AND match_id IS NOT NULL
),
windows AS (
    SELECT match_id, make_timestamp((epoch_us(arrival_ts) // 10000000 + 1) * 10000000) AS window_end,
           CAST(SUM(total_run) + 1 AS INTEGER) AS target_runs
    FROM valid WHERE inning = 1 GROUP BY match_id, epoch_us(arrival_ts) // 10000000
),
chase AS (
    SELECT match_id, seq, CAST(arrival_ts AS TIMESTAMP) AS arrived, total_run,
           CASE WHEN dismissal_kind <> '' THEN 1 ELSE 0 END AS wkt,
           CASE WHEN extra_type IN ('wides', 'noballs') THEN 0 ELSE 1 END AS legal
    FROM valid WHERE inning = 2
),
features AS (
    SELECT match_id, seq, arrived,
           SUM(total_run) OVER so_far AS score, SUM(wkt) OVER so_far AS wickets, SUM(legal) OVER so_far AS legal,
           SUM(total_run) OVER recent AS recent_runs, SUM(wkt) OVER recent AS recent_wickets
    FROM chase
    WINDOW so_far AS (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           recent AS (PARTITION BY match_id ORDER BY seq ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT f.match_id, f.seq, 2 AS inning, '' AS season, '' AS match_type, '' AS batting_team,
       '' AS toss_winner, '' AS city, CAST(COALESCE(w.target_runs, 200) AS INTEGER) AS target_runs,
       CAST(score AS INTEGER) AS current_score, CAST(wickets AS INTEGER) AS wickets_down,
       CAST(120 - legal AS INTEGER) AS balls_remaining, CAST(recent_runs AS INTEGER) AS runs_last_12_balls,
       CAST(recent_wickets AS INTEGER) AS wickets_last_12_balls
FROM features f ASOF LEFT JOIN windows w ON f.match_id = w.match_id AND f.arrived >= w.window_end
