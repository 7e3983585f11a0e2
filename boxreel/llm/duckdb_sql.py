"""DuckDB reference queries that tests use to verify the output of the corpus jobs."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = """
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
"""

# The counts used by the quality rules, without the final filter decision.
TEXT_COUNTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_EXPR} AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), starts AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, start FROM starts QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

# Connected components of documents whose three-word shingles have a Jaccard similarity of at least 0.9.
NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE lowered AS ({_LOWERCASE_SQL}), split AS (
    SELECT doc_id, {_WORDS_EXPR} AS words FROM lowered
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' '))
    ) AS s
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b ON a.s = b.s AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reach.doc_id) AS n_shingles, min(other) AS component_id
FROM reach GROUP BY doc_id
"""

# Unigram log probability of each document. The empty string is the end-of-document token.
UNIGRAM_SCORES_SQL = f"""
WITH RECURSIVE checksums(doc_id, step, crc) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, step + 1, xor(fed >> 1, (fed & 1) * 3988292384) FROM (
        SELECT *, xor(crc, IF(step % 8 = 0, ascii((doc_id::VARCHAR)[step // 8 + 1]), 0)) AS fed FROM checksums
    ) WHERE step < 8 * length(doc_id::VARCHAR)
), folds AS (
    SELECT doc_id, xor(max_by(crc, step), 4294967295) % 5 = 1 AS held_out FROM checksums GROUP BY doc_id
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_EXPR}, '')) AS token FROM ({_LOWERCASE_SQL}) JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""
