"""Reference DuckDB SQL for the corpus results expressible in SQL. Not optimised for scale."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# Reference query for ``queries.find_near_duplicates``.
NEAR_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[n:n + 4] FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, other_id FROM links
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other_id) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

# Reference query for the ``queries.apply_quality_rules`` columns independent of the learnt rules.
BASE_STATISTICS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest([words[n:n + 7] FOR n IN range(1, len(words) - 6)]) AS eight,
           unnest(range(1, len(words) - 6)) AS start
    FROM split
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1), range(8) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

_ASCII_LOWER_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_TERM_SQL = rf"unnest(regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

# Reference query for ``queries.search_benchmark_items``.
BM25_TOP_K_SQL = f"""
WITH counts AS MATERIALIZED (
    SELECT place, doc_id, term, count(*) AS tf
    FROM (SELECT place, doc_id, {_TERM_SQL} AS term
          FROM (SELECT *, row_number() OVER () AS place FROM documents))
    GROUP BY ALL
), totals AS (
    SELECT count(DISTINCT place) AS documents, sum(tf) AS terms FROM counts
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, totals GROUP BY term, documents
), norms AS (
    SELECT place, 25 + 75 * sum(tf) * documents // terms AS norm
    FROM counts, totals GROUP BY place, documents, terms
), scores AS (
    SELECT item_id, text, place, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT item_id, text, {_TERM_SQL} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (place)
    GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

# Reference query for ``queries.mine_collocations``.
COLLOCATIONS_SQL = rf"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({_ASCII_LOWER_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), frequent AS MATERIALIZED (
    SELECT lang, gram, count(*) AS f
    FROM (SELECT lang, unnest([words[i:i + more] FOR i IN range(1, len(words) - more + 1)]) AS gram
          FROM pieces, range(4) sizes(more))
    GROUP BY ALL HAVING f >= 30
), absorbed AS (
    SELECT shorter.lang, shorter.gram
    FROM (SELECT lang, f, gram[i:j] AS part FROM frequent, range(1, 4) a(i), range(2, 5) b(j)
          WHERE i < j AND j <= len(gram) AND j - i + 1 < len(gram)) longer
    JOIN frequent shorter ON shorter.lang = longer.lang AND shorter.gram = longer.part
    WHERE 100 * longer.f >= 80 * shorter.f
), weakest AS (
    SELECT c.lang, array_to_string(c.gram, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
           (2000000 * c.f::HUGEINT // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(gram))) AS k
          FROM frequent ANTI JOIN absorbed USING (lang, gram)) c
    JOIN frequent head ON head.lang = c.lang AND head.gram = c.gram[:k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.gram = c.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.gram ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
