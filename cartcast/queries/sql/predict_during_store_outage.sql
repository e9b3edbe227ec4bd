-- The answers to the prediction requests when there are no snapshots.
WITH valid AS (
    SELECT * REPLACE (coalesce(is_addtocart, 0) AS is_addtocart)
    FROM predict_requests WHERE coalesce(is_addtocart, 0) IN (0, 1)
), featured AS (
    SELECT request_id, 'realtime' AS feature_source, is_addtocart, l.* EXCLUDE (request_id, hit)
    FROM valid JOIN live_features l USING (request_id) WHERE hit
    UNION ALL
    SELECT request_id, 'manual', is_addtocart, COLUMNS('_prev') FROM valid
    WHERE COLUMNS('_prev') IS NOT NULL
      AND request_id NOT IN (SELECT request_id FROM live_features WHERE hit)
), placed AS (
    SELECT * EXCLUDE (inputs, edges),
           [list_max([edge FOR edge IN edges[n] IF edge <= x]) FOR x, n IN inputs] AS cell
    FROM (SELECT *, [is_addtocart, *COLUMNS('_prev')] AS inputs FROM featured)
    JOIN thresholds ON true
), margins AS (
    SELECT cell, model_name, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS proba
    FROM (SELECT DISTINCT cell FROM placed) JOIN leaf_boxes
      ON model_name = 'baseline' AND
         cell[1] >= lows[1] AND cell[1] < highs[1] AND
         cell[2] >= lows[2] AND cell[2] < highs[2] AND
         cell[3] >= lows[3] AND cell[3] < highs[3] AND
         cell[4] >= lows[4] AND cell[4] < highs[4] AND
         cell[5] >= lows[5] AND cell[5] < highs[5] AND
         cell[6] >= lows[6] AND cell[6] < highs[6] AND
         cell[7] >= lows[7] AND cell[7] < highs[7]
    GROUP BY cell, model_name
), scored AS (
    SELECT * FROM placed JOIN margins USING (cell)
)
SELECT request_id, feature_source, proba,
       CASE WHEN asked.is_addtocart NOT IN (0, 1) THEN 'bad_is_addtocart'
            WHEN feature_source IS NOT NULL THEN NULL
            WHEN user_id IS NOT NULL AND item_id IS NOT NULL THEN 'store_unavailable'
            ELSE 'missing_features' END AS error
FROM predict_requests asked LEFT JOIN scored USING (request_id)
