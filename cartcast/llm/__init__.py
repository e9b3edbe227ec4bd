"""Text corpus preparation for language model training.

``language_id``         nearest-centroid language identification with rejection
``quality_rules``       a learned decision list over text statistics
``quality_classifier``  logistic regression on hashed word n-grams
``fingerprints``        fingerprints from locally consistent parsing
``jaccard_join``        near-duplicate clusters from an LSH forest and exact verification
``trie_bpe``            byte-pair encoding over a trie of words, and decoding
``token_files``         entropy-coded files of token IDs
``packing``             fixed-length sequence packing with cutting-stock patterns
``sharding``            placement in a weighted tree of regions, racks and shards
``warc_derivatives``    metadata and plain-text records from web archive responses
``lexical_search``      exact BM25 ranking by best-first search of ball trees
``collocations``        collocations, counted over the dictionary of a prefix-free parse
``main_text``           main content extraction with a conditional random field over page blocks
``queries``             the operators exposed as functions of a session and a dataset directory
``definitions``         SQL definitions of the query results that can be expressed in SQL

Documents are rows with an integer ``doc_id`` and a string ``text``. Nothing else in the library
depends on this package.
"""
