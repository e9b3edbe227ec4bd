-- The item ids in each typed list, or why there are none.
WITH parsed AS (
    SELECT form_id, user_id,
           [regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            FOR piece IN string_split(coalesce(candidate_text, ''), ',')] AS pieces,
           [if(regexp_full_match(piece, '[+-]?[0-9]+'), try_cast(piece AS BIGINT), NULL)
            FOR piece IN pieces IF piece <> ''] AS ids,
           CASE WHEN list_count(ids) < len(ids) THEN 'not_an_integer'
                WHEN len(ids) = 0 THEN 'empty' END AS error
    FROM candidate_forms
)
SELECT form_id, user_id, if(error IS NULL, ids, NULL) AS item_ids, error FROM parsed
