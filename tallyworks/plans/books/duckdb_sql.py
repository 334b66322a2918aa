"""The book reports in DuckDB SQL, over views named after the tables in a data directory."""

PREVIEW = """
SELECT book_id, line_no, line_text,
       CASE WHEN length(line_text) > 20 THEN line_text[1:17] || '...' ELSE line_text END AS shown
FROM book_lines QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY line_no) <= 20"""

WORD_COUNTS = r"""
SELECT lower(word) AS word, count(*) AS occurrences, count(DISTINCT book_id) AS books
FROM (SELECT book_id, unnest(regexp_extract_all(line_text, '[\pL\pM]+')) AS word FROM book_lines)
GROUP BY 1"""
