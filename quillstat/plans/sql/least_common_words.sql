-- The least frequent word across all bodies, ties by word.
WITH l AS (SELECT regexp_replace(unnest(string_split(body, chr(10))), chr(13) || '$', '') AS line FROM work_texts),
c AS (SELECT word, COUNT(*)::BIGINT AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM l) GROUP BY word)
SELECT 1 AS rank, word, n FROM c ORDER BY n, word COLLATE "binary" LIMIT 1
