"""DuckDB reference SQL for the corpus queries."""

_LINES_CTE = r"""
WITH texts AS (
    SELECT doc_id, regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS parts
    FROM documents WHERE text <> ''
), lines AS (
    SELECT doc_id, generate_subscripts(parts, 1)::INTEGER AS line_no, unnest(parts) AS line FROM texts
)"""

WORD_COUNT = f"""{_LINES_CTE}
SELECT word, count(*) AS occurrences FROM (SELECT unnest(string_split(line, ' ')) AS word FROM lines) GROUP BY ALL"""

TEXT_TOTALS = f"""{_LINES_CTE}
SELECT (SELECT count(text) FROM documents) AS n_files, count(*) AS n_lines,
       coalesce(sum(len(string_split(line, ' '))), 0)::BIGINT AS n_tokens,
       coalesce(sum(length(line)), 0)::BIGINT AS n_chars,
       count(*) FILTER (contains(line, 'a')) AS lines_with_a, count(*) FILTER (contains(line, 'b')) AS lines_with_b
FROM lines"""

LINES_CONTAINING = f"{_LINES_CTE} SELECT * FROM lines WHERE contains(line, 'at')"

WORD_COUNT_WITH_LENGTH = r"""
SELECT word, count(*) OVER (PARTITION BY word) AS occurrences, length(word)::INTEGER AS word_length
FROM (SELECT unnest(regexp_split_to_array(text, '[, \n\r]')) AS word FROM documents)
WHERE length(word) >= 3"""

NUMBER_TOKEN_SUM = r"""
SELECT count(number) AS n_numbers, coalesce(sum(number), 0)::DECIMAL(38, 0) AS total,
       count(*) - count(number) AS n_rejected
FROM (SELECT CASE WHEN regexp_full_match(token, '[+-]?[0-9]{1,18}') THEN token::BIGINT END AS number
      FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\v\f\r]+')) AS token FROM documents))"""

TF_IDF_TERMS = r"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \n\r]+')) AS term FROM documents) GROUP BY ALL
)
SELECT *, tf * ln(((SELECT count(text) FROM documents) + 1) / (df + 1)) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM counts)"""
