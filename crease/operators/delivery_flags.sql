-- Wicket and legal-ball flags of every valid delivery.
WITH valid AS (
    SELECT * FROM deliveries
    WHERE inning IS NOT NULL AND team_name IS NOT NULL AND over_num IS NOT NULL
      AND batsman_name IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
      AND extra_type IS NOT NULL AND extra_run IS NOT NULL AND total_run IS NOT NULL
      AND batsman_run IS NOT NULL AND dismissal_kind IS NOT NULL
      AND dismissed_player IS NOT NULL AND fielders_name IS NOT NULL AND match_id IS NOT NULL
)
SELECT match_id, seq, extra_type, dismissal_kind,
       CAST(CASE WHEN dismissal_kind <> '' THEN 1 ELSE 0 END AS INTEGER) AS is_wicket,
       CAST(CASE WHEN extra_type IN ('wides', 'noballs') THEN 0 ELSE 1 END AS INTEGER) AS is_legal
FROM valid
