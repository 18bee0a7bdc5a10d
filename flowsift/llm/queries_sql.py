"""DuckDB SQL for the corpus results that SQL can state, against which the tests compare the queries."""

_WORDS_SQL = r"""
    list_filter(
        string_split_regex(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t-\r]+'
        ),
        lambda word: word != ''
    )
"""

UNIGRAM_SCORES_SQL = f"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, chr(10))) AS word FROM documents
    ), counts AS (
        SELECT word, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY word
    ), totals AS (
        SELECT sum(n)::BIGINT AS train_tokens, count(*) AS n_words FROM counts
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
           sum(log10((coalesce(n, 0) + 1) / (train_tokens + n_words + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (word), totals
    GROUP BY ALL
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, {_WORDS_SQL} AS words FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest(
            [array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
        ) AS shingle
        FROM worded WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), common AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
