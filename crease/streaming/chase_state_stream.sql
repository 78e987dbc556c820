-- Chase state as a stream in seq order computes it: the target counts only the
-- first-innings rows with smaller seq than the chase row (200 while there are none).
WITH valid AS (
    SELECT * FROM deliveries
    WHERE inning IS NOT NULL AND team_name IS NOT NULL AND over_num IS NOT NULL
      AND batsman_name IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
      AND extra_type IS NOT NULL AND extra_run IS NOT NULL AND total_run IS NOT NULL
      AND batsman_run IS NOT NULL AND dismissal_kind IS NOT NULL
      AND dismissed_player IS NOT NULL AND fielders_name IS NOT NULL AND match_id IS NOT NULL
),
ordered AS (
    SELECT match_id, seq, inning, total_run,
           CASE WHEN dismissal_kind <> '' THEN 1 ELSE 0 END AS wkt,
           CASE WHEN extra_type IN ('wides', 'noballs') THEN 0 ELSE 1 END AS legal,
           SUM(CASE WHEN inning = 1 THEN total_run ELSE 0 END)
               OVER (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_runs,
           SUM(CASE WHEN inning = 1 THEN 1 ELSE 0 END)
               OVER (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_rows
    FROM valid
),
chase AS (SELECT * FROM ordered WHERE inning = 2)
SELECT match_id, seq, 2 AS inning, '' AS season, '' AS match_type, '' AS batting_team,
       '' AS toss_winner, '' AS city,
       CAST(CASE WHEN first_rows > 0 THEN first_runs + 1 ELSE 200 END AS INTEGER) AS target_runs,
       CAST(SUM(total_run) OVER so_far AS INTEGER) AS current_score,
       CAST(SUM(wkt) OVER so_far AS INTEGER) AS wickets_down,
       CAST(120 - SUM(legal) OVER so_far AS INTEGER) AS balls_remaining,
       CAST(SUM(total_run) OVER recent AS INTEGER) AS runs_last_12_balls,
       CAST(SUM(wkt) OVER recent AS INTEGER) AS wickets_last_12_balls
FROM chase
WINDOW so_far AS (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       recent AS (PARTITION BY match_id ORDER BY seq ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
