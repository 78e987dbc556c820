-- Balls, runs and wickets of every batter and bowler, per match and innings.
WITH valid AS (
    SELECT * FROM deliveries
    WHERE inning IS NOT NULL AND team_name IS NOT NULL AND over_num IS NOT NULL
      AND batsman_name IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
      AND extra_type IS NOT NULL AND extra_run IS NOT NULL AND total_run IS NOT NULL
      AND batsman_run IS NOT NULL AND dismissal_kind IS NOT NULL
      AND dismissed_player IS NOT NULL AND fielders_name IS NOT NULL AND match_id IS NOT NULL
      AND extra_type <> 'match_start'
), lines AS (
    SELECT match_id, inning, 'batting' AS role, batsman_name AS player, CAST(extra_type <> 'wides' AS INT) AS balls,
           batsman_run AS runs, 0 AS wickets
    FROM valid
    UNION ALL
    SELECT match_id, inning, 'batting', non_striker, 0, 0, 0 FROM valid
    UNION ALL
    SELECT match_id, inning, 'batting', dismissed_player, 0, 0, 1 FROM valid WHERE dismissal_kind <> ''
    UNION ALL
    SELECT match_id, inning, 'bowling', bowler, CAST(extra_type NOT IN ('wides', 'noballs') AS INT),
           total_run - CASE WHEN extra_type IN ('byes', 'legbyes', 'penalty') THEN extra_run ELSE 0 END,
           CAST(dismissal_kind NOT IN ('', 'run out', 'retired hurt') AS INT)
    FROM valid
)
SELECT match_id, inning, role, player, CAST(SUM(balls) AS BIGINT) AS balls, CAST(SUM(runs) AS BIGINT) AS runs,
       CAST(SUM(wickets) AS BIGINT) AS wickets
FROM lines WHERE player <> '' GROUP BY match_id, inning, role, player
