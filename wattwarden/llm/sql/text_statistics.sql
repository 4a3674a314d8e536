WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
repeated_windows AS (
    SELECT row_no, start
    FROM (SELECT row_no, words, unnest(range(1, len(words) - 3)) AS start FROM texts)
    QUALIFY count(*) OVER (PARTITION BY row_no, words[start : start + 4]) > 1
),
repeats AS (
    SELECT row_no, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT row_no, unnest(range(start, start + 5)) AS place FROM repeated_windows)
    GROUP BY row_no
),
duplicates AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT row_no, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_dup_lines, 0) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * coalesce(n_repeat_words, 0) > 20 * len(words) AS base_failed
FROM texts LEFT JOIN repeats USING (row_no) LEFT JOIN duplicates USING (row_no)
