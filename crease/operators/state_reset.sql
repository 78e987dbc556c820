-- Chase state where start markers restart the totals of their innings.
WITH valid AS (
    SELECT * FROM deliveries
    WHERE inning IS NOT NULL AND team_name IS NOT NULL AND over_num IS NOT NULL
      AND batsman_name IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
      AND extra_type IS NOT NULL AND extra_run IS NOT NULL AND total_run IS NOT NULL
      AND batsman_run IS NOT NULL AND dismissal_kind IS NOT NULL
      AND dismissed_player IS NOT NULL AND fielders_name IS NOT NULL AND match_id IS NOT NULL
),
first AS (SELECT * FROM valid WHERE inning = 1),
last_marker AS (
    SELECT match_id, MAX(seq) AS m FROM first WHERE extra_type = 'match_start' GROUP BY match_id
),
targets AS (
    SELECT f.match_id, CAST(SUM(f.total_run) + 1 AS INTEGER) AS target_runs
    FROM first f LEFT JOIN last_marker l ON f.match_id = l.match_id
    WHERE l.m IS NULL OR f.seq > l.m
    GROUP BY f.match_id
),
chase AS (
    SELECT match_id, seq, extra_type, total_run,
           CASE WHEN dismissal_kind <> '' THEN 1 ELSE 0 END AS wkt,
           CASE WHEN extra_type IN ('wides', 'noballs') THEN 0 ELSE 1 END AS legal,
           SUM(CASE WHEN extra_type = 'match_start' THEN 1 ELSE 0 END)
               OVER (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
    FROM valid WHERE inning = 2
),
plays AS (SELECT * FROM chase WHERE extra_type <> 'match_start')
SELECT p.match_id, p.seq, 2 AS inning, '' AS season, '' AS match_type, '' AS batting_team,
       '' AS toss_winner, '' AS city, CAST(COALESCE(t.target_runs, 200) AS INTEGER) AS target_runs,
       CAST(SUM(total_run) OVER so_far AS INTEGER) AS current_score,
       CAST(SUM(wkt) OVER so_far AS INTEGER) AS wickets_down,
       CAST(120 - SUM(legal) OVER so_far AS INTEGER) AS balls_remaining,
       CAST(SUM(total_run) OVER recent AS INTEGER) AS runs_last_12_balls,
       CAST(SUM(wkt) OVER recent AS INTEGER) AS wickets_last_12_balls
FROM plays p LEFT JOIN targets t ON p.match_id = t.match_id
WINDOW so_far AS (PARTITION BY p.match_id, segment ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       recent AS (PARTITION BY p.match_id, segment ORDER BY seq ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
