-- Chase state after every valid second-innings delivery, over a table named
-- deliveries. Copies of a row share seq; being identical, their order among
-- themselves does not change the multiset of results.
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
           CASE WHEN extra_type IN ('wides', 'noballs') THEN 0 ELSE 1 END AS legal
    FROM valid WHERE inning = 2
)
SELECT c.match_id, c.seq, 2 AS inning,
       '' AS season, '' AS match_type, '' AS batting_team, '' AS toss_winner, '' AS city,
       CAST(COALESCE(t.target_runs, 200) AS INTEGER) AS target_runs,
       CAST(SUM(c.total_run) OVER so_far AS INTEGER) AS current_score,
       CAST(SUM(c.wkt) OVER so_far AS INTEGER) AS wickets_down,
       CAST(120 - SUM(c.legal) OVER so_far AS INTEGER) AS balls_remaining,
       CAST(SUM(c.total_run) OVER recent AS INTEGER) AS runs_last_12_balls,
       CAST(SUM(c.wkt) OVER recent AS INTEGER) AS wickets_last_12_balls
FROM chase c LEFT JOIN targets t ON c.match_id = t.match_id
WINDOW so_far AS (PARTITION BY c.match_id ORDER BY c.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       recent AS (PARTITION BY c.match_id ORDER BY c.seq ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
