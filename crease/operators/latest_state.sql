-- Per match, the chase state after its last chase row (the later copy when it repeats).
WITH valid AS (
    SELECT * FROM deliveries
    WHERE inning IS NOT NULL AND team_name IS NOT NULL AND over_num IS NOT NULL
      AND batsman_name IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
      AND extra_type IS NOT NULL AND extra_run IS NOT NULL AND total_run IS NOT NULL
      AND batsman_run IS NOT NULL AND dismissal_kind IS NOT NULL
      AND dismissed_player IS NOT NULL AND fielders_name IS NOT NULL AND match_id IS NOT NULL
),
targets AS (
    SELECT match_id, CAST(SUM(total_run) + 1 AS INTEGER) AS target_runs
    FROM valid WHERE inning = 1 GROUP BY match_id
),
chase AS (
    SELECT match_id, seq, total_run,
           CASE WHEN dismissal_kind <> '' THEN 1 ELSE 0 END AS wkt,
           CASE WHEN extra_type IN ('wides', 'noballs') THEN 0 ELSE 1 END AS legal,
           ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY seq DESC) AS back
    FROM valid WHERE inning = 2
)
SELECT c.match_id, MAX(seq) AS seq, 2 AS inning, '' AS season, '' AS match_type, '' AS batting_team,
       '' AS toss_winner, '' AS city, CAST(COALESCE(MAX(t.target_runs), 200) AS INTEGER) AS target_runs,
       CAST(SUM(total_run) AS INTEGER) AS current_score, CAST(SUM(wkt) AS INTEGER) AS wickets_down,
       CAST(120 - SUM(legal) AS INTEGER) AS balls_remaining,
       CAST(SUM(CASE WHEN back <= 12 THEN total_run ELSE 0 END) AS INTEGER) AS runs_last_12_balls,
       CAST(SUM(CASE WHEN back <= 12 THEN wkt ELSE 0 END) AS INTEGER) AS wickets_last_12_balls
FROM chase c LEFT JOIN targets t ON c.match_id = t.match_id
GROUP BY c.match_id
