"""Straightforward DuckDB reference implementations of the corpus queries."""

SOURCE_MIX_SQL = r"""
WITH sized AS (
    SELECT doc_id, source,
           coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size,
           md5(concat_ws('|', 42, coalesce(doc_id::VARCHAR, text))) AS digest
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (1.5::DOUBLE * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER stopped, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER stopped, 0)) AS words_per_weight
    FROM sources
    WINDOW stopped AS (
        ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), targets AS (
    SELECT source, source_size,
           least(2 * source_size, weight * (SELECT max(words_per_weight) FROM levels)) AS target
    FROM sources
), rates AS (
    SELECT *, coalesce(target / nullif(source_size, 0), 0) AS rate FROM targets
), counted AS (
    SELECT *, floor(rate)::BIGINT
              + (('0x' || digest[:13])::BIGINT / 16 ** 13 < rate - floor(rate))::BIGINT AS copies
    FROM sized JOIN rates ON sized.source IS NOT DISTINCT FROM rates.source
)
SELECT doc_id, size, source_size, target, size * copies AS taken, copies FROM counted
"""

EXACT_DEDUP_SQL = """
WITH folded AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM folded
"""

LINE_DEDUP_SQL = """
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS content
    FROM lines
), later AS (
    SELECT doc_id, place FROM windows WHERE len(content) = 3 AND content <> ['', '', '']
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), covered AS (
    SELECT doc_id, unnest(range(place, place + 3)) AS place FROM later
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS kept_text
    FROM lines ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(len(lines), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_removed,
       if(n_lines = 0, text, coalesce(kept_text, '')) AS text
FROM documents LEFT JOIN split USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS content
    FROM words
), later AS (
    SELECT doc_id, place FROM windows WHERE len(content) = 20
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), covered AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingled AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM words QUALIFY place <= greatest(n - 4, 1)
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled
), pairs AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING count(*) / (a.size + b.size - count(*)) >= 0.8::DOUBLE
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, pairs.other_id FROM reached JOIN pairs ON reached.other_id = pairs.doc_id
)
SELECT doc_id, min(other_id) AS class_id,
       (SELECT count(*) FROM pairs WHERE pairs.doc_id = reached.doc_id) AS links,
       count(*) AS class_size, min(other_id) = doc_id AS kept
FROM reached GROUP BY doc_id
"""
