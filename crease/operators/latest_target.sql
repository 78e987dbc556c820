-- Per match, the target of its latest 10-second first-innings window.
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
)
SELECT match_id, window_end, target_runs FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY window_end DESC) AS rn FROM windows
) WHERE rn = 1
