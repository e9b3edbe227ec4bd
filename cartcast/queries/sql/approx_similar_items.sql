-- Every pair of items whose audiences of five or more overlap by at least 30%.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS audience
    FROM (SELECT DISTINCT user_id, item_id FROM usable_events) QUALIFY audience >= 5
)
SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS shared_users,
       shared_users / (a.audience + b.audience - shared_users) AS similarity
FROM members a JOIN members b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.audience, b.audience HAVING similarity >= 0.3
