-- Authors, works and hits behind each top tag.
WITH aw AS (SELECT DISTINCT author, work_id FROM works),
wt AS (SELECT DISTINCT work_id, unnest(string_split(freeforms, ', ')) AS tag FROM work_tags WHERE freeforms IS NOT NULL AND freeforms <> ''),
tc AS (SELECT aw.author, wt.tag, COUNT(*) AS n FROM aw JOIN wt ON aw.work_id = wt.work_id WHERE wt.tag <> '' GROUP BY ALL),
rk AS (SELECT author, tag, row_number() OVER (PARTITION BY author ORDER BY n DESC, tag COLLATE "binary") AS rn FROM tc),
tops AS (SELECT a.author, MAX(CASE WHEN rn = 1 THEN tag END) AS tag1, MAX(CASE WHEN rn = 2 THEN tag END) AS tag2,
                MAX(CASE WHEN rn = 3 THEN tag END) AS tag3
         FROM (SELECT DISTINCT author FROM works) a LEFT JOIN rk ON a.author = rk.author GROUP BY a.author),
aw2 AS (SELECT author, work_id, MAX(CASE WHEN num_hits IS NULL OR num_hits = '' THEN 0 WHEN regexp_full_match(num_hits, '[0-9,]+') THEN CAST(replace(num_hits, ',', '') AS BIGINT) END) AS hits FROM works GROUP BY ALL),
own AS (SELECT author, COUNT(*) AS works, SUM(hits) AS hits FROM aw2 GROUP BY author),
tt AS (SELECT author, unnest([tag1, tag2, tag3]) AS tag FROM tops)
SELECT tag, COUNT(*) AS n_authors, SUM(works)::BIGINT AS n_works, SUM(hits)::BIGINT AS total_hits, SUM(hits) / SUM(works) AS mean_hits
FROM tt JOIN own USING (author) WHERE tag IS NOT NULL GROUP BY tag
