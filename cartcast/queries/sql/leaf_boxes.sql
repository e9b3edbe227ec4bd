-- Every leaf with the range of each of the seven features that leads to it.
WITH RECURSIVE paths AS (
    SELECT model_name, nodes, nodes[1] AS node,
           ['-inf'::DOUBLE FOR n IN range(7)] AS lows, ['inf'::DOUBLE FOR n IN range(7)] AS highs
    FROM model_trees
    UNION ALL
    SELECT model_name, nodes, nodes[if(goes_left, node.left_node, node.right_node) + 1],
           [if(n = split AND NOT goes_left, greatest(low, node.threshold), low) FOR low, n IN lows],
           [if(n = split AND goes_left, least(high, node.threshold), high) FOR high, n IN highs]
    FROM (SELECT *, unnest([true, false]) AS goes_left,
                 list_position(['is_addtocart',
                                'user_event_count_prev',
                                'item_event_count_prev',
                                'user_item_event_count_prev',
                                'user_time_since_prev_event_sec',
                                'item_time_since_prev_event_sec',
                                'user_item_time_since_prev_event_sec'], node.feature) AS split
          FROM paths WHERE node.feature IS NOT NULL)
)
SELECT model_name, lows, highs, node.leaf_value FROM paths WHERE node.feature IS NULL
