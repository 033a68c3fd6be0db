"""Brute-force reference implementations of the text jobs in DuckDB SQL."""

_WORDS_SQL = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL)} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
    FROM placed QUALIFY place <= greatest(1, n_words - 4)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_common >= 80 * (a.n_shingles + b.n_shingles - n_common)),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, n_shingles, min(target) AS component_id, count(*) AS component_size, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

INFILLING_DIGESTS = r"""
WITH
cut AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
           [('0x' || substr(sha256('42:' || doc_id), 8 * k + 1, 8))::BIGINT FOR k IN range(4)] AS h,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high
    FROM documents),
parts AS (
    SELECT doc_id, whole, n,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form,
           coalesce(array_to_string(units[1:low], ''), '') AS head,
           coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(units[high + 1:n], ''), '') AS tail
    FROM cut)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""

TOP_COLLOCATIONS = rf"""
WITH
pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWERCASE_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
worded AS (
    SELECT lang, row_number() OVER () AS piece_no, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
placed AS (SELECT lang, piece_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
followed AS (
    SELECT lang, word, lead(word, 1) OVER piece AS w2, lead(word, 2) OVER piece AS w3, lead(word, 3) OVER piece AS w4
    FROM placed WINDOW piece AS (PARTITION BY piece_no ORDER BY place)),
spelt AS (
    SELECT lang, word, word || ' ' || w2 AS two, two || ' ' || w3 AS three, three || ' ' || w4 AS four FROM followed),
runs AS (SELECT lang, unnest([word, two, three, four]) AS phrase FROM spelt),
totals AS (SELECT lang, count(*) AS n FROM placed GROUP BY lang),
counts AS MATERIALIZED (
    SELECT lang, string_split(phrase, ' ') AS words, count(*) AS f
    FROM runs WHERE phrase IS NOT NULL GROUP BY lang, phrase HAVING f >= 30),
inner_runs AS (
    SELECT lang, words[low:high] AS words, f FROM counts, range(1, 5) lows(low), range(1, 5) highs(high)
    WHERE low < high AND high <= len(counts.words) AND high - low + 1 < len(counts.words)),
halves AS MATERIALIZED (
    SELECT lang, array_to_string(words, ' ') AS phrase, f AS a, k, words[:k] AS head, words[k + 1:] AS tail
    FROM counts c JOIN range(1, 4) places(k) ON k < len(words)
    WHERE NOT EXISTS (FROM inner_runs i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 80 * c.f)),
cuts AS (
    SELECT h.lang, phrase, a, heads.f AS l, tails.f AS r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM halves h
    LEFT JOIN counts heads ON heads.lang = h.lang AND heads.words = head
    LEFT JOIN counts tails ON tails.lang = h.lang AND tails.words = tail
    QUALIFY row_number() OVER (PARTITION BY h.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts JOIN totals USING (lang) QUALIFY rank <= 2000
"""
