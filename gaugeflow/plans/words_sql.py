"""DuckDB SQL equivalents of the ``words`` queries."""

_WORD_COUNTS_CTE = r"""
tokens AS (
    SELECT unnest(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]+')) AS word FROM documents
),
counts AS (SELECT word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY word)
"""

WORD_COUNTS = f"WITH {_WORD_COUNTS_CTE} SELECT * FROM counts"

TOP_WORDS = f"""
WITH {_WORD_COUNTS_CTE}
SELECT (row_number() OVER (ORDER BY count DESC, word))::INT AS rank, word, count
FROM counts
QUALIFY rank <= 20
"""

CORPUS_TOTALS = f"""
WITH {_WORD_COUNTS_CTE}
SELECT (SELECT coalesce(sum(len(string_split(text, chr(10)))), 0)::BIGINT FROM documents)
       AS total_lines,
       coalesce(sum(count), 0)::BIGINT AS total_words, count(*) AS unique_words
FROM counts
"""
