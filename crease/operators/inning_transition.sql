-- Innings transition per match in seq order, the triggering row's runs included.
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
           ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY seq) AS rn,
           FIRST_VALUE(inning) OVER (PARTITION BY match_id ORDER BY seq) AS first_inning
    FROM valid
),
marked AS (
    SELECT *, MIN(CASE WHEN inning = 2 THEN rn END) OVER (PARTITION BY match_id) AS trig_rn FROM ordered
)
SELECT 'target' AS record_type, match_id, MAX(CASE WHEN rn = trig_rn THEN seq END) AS seq,
       CAST(NULL AS INTEGER) AS inning, CAST(NULL AS INTEGER) AS total_run,
       CAST(COALESCE(SUM(CASE WHEN rn < trig_rn THEN total_run END), 0) + MAX(CASE WHEN rn = trig_rn THEN total_run END) + 1 AS INTEGER) AS target_score,
       TRUE AS first_innings_done
FROM marked WHERE first_inning = 1 AND trig_rn IS NOT NULL
GROUP BY match_id
UNION ALL
SELECT 'delivery', match_id, seq, inning, total_run, CAST(NULL AS INTEGER), CAST(NULL AS BOOLEAN)
FROM marked WHERE first_inning <> 1 OR rn >= trig_rn
