-- Links between documents whose 4-word shingles are 85 percent alike, and their components.
WITH RECURSIVE texts AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
        ) AS shingle
    FROM placed
    QUALIFY place = 0 OR place + 4 <= n
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles AS a
        JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        JOIN sizes AS own ON own.doc_id = a.doc_id
        JOIN sizes AS their ON their.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, own.size, their.size
    HAVING 100 * count(*) >= 85 * (own.size + their.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM texts
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
