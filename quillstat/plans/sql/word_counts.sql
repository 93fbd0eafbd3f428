-- Occurrences of every distinct word across all bodies.
WITH l AS (SELECT regexp_replace(unnest(string_split(body, chr(10))), chr(13) || '$', '') AS line FROM work_texts)
SELECT word, COUNT(*)::BIGINT AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM l) GROUP BY word
