-- The answer to every prediction request.
WITH featured AS (
    SELECT * FROM resolve_features WHERE error IS NULL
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
SELECT request_id, user_id, item_id, scored.feature_source, proba, model_name,
       if(proba IS NULL, NULL, 0.5::DOUBLE) AS threshold, resolved.error
FROM predict_requests JOIN resolve_features resolved USING (request_id)
LEFT JOIN scored USING (request_id)
