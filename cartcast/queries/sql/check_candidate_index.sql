-- Each index document's fault, or its sizes and settings.
SELECT doc_id, error, len(list_distinct(user_ids)) AS user_count,
       len(popular_items) AS popular_count, pool_multiplier, min_pool_size
FROM parsed_index_documents
