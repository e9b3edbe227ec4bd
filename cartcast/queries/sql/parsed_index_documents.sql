-- The fields of every index document, with its users as a list in either layout.
WITH objects AS (
    SELECT doc_id,
           if(json_valid(doc_text), if(json_type(doc_text) = 'OBJECT', doc_text::JSON, NULL), NULL)
               AS doc
    FROM index_documents
), fields AS (
    SELECT doc_id, doc, (doc ->> 'popular_items')::JSON AS popular,
           (doc ->> 'user_recent_items')::JSON AS listing,
           [doc -> 'artifact_version', doc -> 'candidate_pool_multiplier',
            doc -> 'min_candidate_pool_size'] AS settings,
           if(json_type(listing) = 'OBJECT', [try_cast(id AS JSON) FOR id IN json_keys(listing)],
              [json_extract(e, 'user_id') FOR e IN json_extract(listing, '$[*]')]) AS users,
           if(json_type(listing) = 'OBJECT', json_extract(listing, '$.*'),
              [json_extract(e, 'item_ids') FOR e IN json_extract(listing, '$[*]')]) AS lists
    FROM objects
), shapes AS (
    SELECT *, coalesce(lists, []) || [coalesce(popular, '[]'::JSON)] AS arrays,
           coalesce(users, []) || [s FOR s IN settings IF json_type(s) <> 'NULL']
           || flatten([json_extract(a, '$[*]') FOR a IN arrays]) AS integers
    FROM fields
)
SELECT doc_id,
       CASE WHEN doc IS NULL OR json_type(listing) NOT IN ('ARRAY', 'OBJECT')
              OR len([a FOR a IN arrays IF json_type(a) IS DISTINCT FROM 'ARRAY']) > 0
              OR len([n FOR n IN integers IF try_cast(n AS BIGINT) IS NULL
                                          OR json_type(n) NOT LIKE '%BIGINT']) > 0 THEN 'bad_json'
            WHEN settings[1]::BIGINT IS DISTINCT FROM 1 THEN 'bad_version'
            WHEN listing IS NULL THEN 'no_users'
            WHEN coalesce(json_array_length(popular), 0) = 0 THEN 'no_popular_items' END AS error,
       if(error IS NULL, users::BIGINT[], NULL) AS user_ids,
       if(error IS NULL, lists::BIGINT[][], NULL) AS item_lists,
       if(error IS NULL, popular::BIGINT[], NULL) AS popular_items,
       if(error IS NULL, coalesce(settings[2]::BIGINT, 10), NULL) AS pool_multiplier,
       if(error IS NULL, coalesce(settings[3]::BIGINT, 50), NULL) AS min_pool_size
FROM shapes
