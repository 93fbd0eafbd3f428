-- Top-three tag combination per author and how many authors share it.
WITH aw AS (SELECT DISTINCT author, work_id FROM works),
wt AS (SELECT DISTINCT work_id, unnest(string_split(freeforms, ', ')) AS tag FROM work_tags WHERE freeforms IS NOT NULL AND freeforms <> ''),
tc AS (SELECT aw.author, wt.tag, COUNT(*) AS n FROM aw JOIN wt ON aw.work_id = wt.work_id WHERE wt.tag <> '' GROUP BY ALL),
rk AS (SELECT author, tag, row_number() OVER (PARTITION BY author ORDER BY n DESC, tag COLLATE "binary") AS rn FROM tc),
tops AS (SELECT a.author, MAX(CASE WHEN rn = 1 THEN tag END) AS tag1, MAX(CASE WHEN rn = 2 THEN tag END) AS tag2,
                MAX(CASE WHEN rn = 3 THEN tag END) AS tag3
         FROM (SELECT DISTINCT author FROM works) a LEFT JOIN rk ON a.author = rk.author GROUP BY a.author),
c AS (SELECT author, tag1 || ',' || tag2 || ',' || tag3 AS tag_combo FROM tops)
SELECT author, tag_combo, CASE WHEN tag_combo IS NULL THEN NULL ELSE COUNT(*) OVER (PARTITION BY tag_combo) END::BIGINT AS n_authors FROM c
