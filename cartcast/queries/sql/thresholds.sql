-- For each of the seven features, the lower edges of the cells that score alike.
SELECT list(edges ORDER BY feature) AS edges
FROM (SELECT feature, list(DISTINCT low) AS edges
      FROM (SELECT unnest(lows) AS low, generate_subscripts(lows, 1) AS feature FROM leaf_boxes)
      GROUP BY feature)
