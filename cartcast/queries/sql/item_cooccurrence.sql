-- Each item's 20 most frequent companions in users' recent lists.
WITH entries AS (SELECT user_id, unnest(item_ids) AS item_id FROM recent_lists)
SELECT a.item_id,
       (row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id))::INTEGER
           AS neighbour_rank,
       b.item_id AS neighbour_id, count(*) AS shared_users
FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id QUALIFY neighbour_rank <= 20
