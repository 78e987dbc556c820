-- Each over of a chase beside the first innings at the same stage.
WITH valid AS (
    SELECT * FROM deliveries
    WHERE inning IS NOT NULL AND team_name IS NOT NULL AND over_num IS NOT NULL
      AND batsman_name IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
      AND extra_type IS NOT NULL AND extra_run IS NOT NULL AND total_run IS NOT NULL
      AND batsman_run IS NOT NULL AND dismissal_kind IS NOT NULL
      AND dismissed_player IS NOT NULL AND fielders_name IS NOT NULL AND match_id IS NOT NULL
), overs AS (
    SELECT match_id, over_num, SUM(total_run) AS runs, SUM(CAST(dismissal_kind <> '' AS INT)) AS wickets
    FROM valid WHERE inning = 2 GROUP BY match_id, over_num
), scores AS (
    SELECT o.*,
           (SELECT SUM(total_run) FROM valid v WHERE v.inning = 2 AND v.match_id = o.match_id AND v.over_num <= o.over_num) AS chase_score,
           (SELECT SUM(CASE WHEN v.over_num <= o.over_num THEN total_run ELSE 0 END)
            FROM valid v WHERE v.inning = 1 AND v.match_id = o.match_id) AS first_score
    FROM overs o
)
SELECT match_id, over_num, CAST(runs AS BIGINT) AS runs, CAST(wickets AS BIGINT) AS wickets,
       CAST(chase_score AS BIGINT) AS chase_score, CAST(first_score AS BIGINT) AS first_score,
       CAST(chase_score - first_score AS BIGINT) AS lead
FROM scores
