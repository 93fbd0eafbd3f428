-- Corpus-wide word and line statistics of all bodies.
WITH l AS (SELECT regexp_replace(unnest(string_split(body, chr(10))), chr(13) || '$', '') AS line FROM work_texts),
p AS (SELECT length(line) - length(replace(line, ' ', '')) + 1 AS w, length(replace(line, ' ', '')) AS chars FROM l)
SELECT COUNT(*)::BIGINT AS n_lines, SUM(w)::BIGINT AS n_words, SUM(chars)::DOUBLE / SUM(w) AS mean_word_length,
       SUM(w)::DOUBLE / COUNT(*) AS mean_words_per_line, MAX(w)::BIGINT AS max_words_line, MIN(w)::BIGINT AS min_words_line
FROM p
