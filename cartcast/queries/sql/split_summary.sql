-- Each split's size before and after thinning, and train's class weight.
SELECT *,
       if(split = 'train' AND positives > 0,
          positives + least(examples - positives, 10 * positives), examples) AS kept_rows,
       positives / kept_rows AS pos_rate,
       if(split = 'train', greatest((kept_rows - positives) / greatest(positives, 1), 1), NULL)
           AS class_weight
FROM (SELECT split, count(*) AS examples, count(*) FILTER (label = 1) AS positives
      FROM labeled_examples GROUP BY split)
