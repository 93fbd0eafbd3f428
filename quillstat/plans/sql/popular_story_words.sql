-- Mean share of each word in stories above the median of hits, and in the others.
WITH h AS (SELECT work_id, MAX(CASE WHEN num_hits IS NULL OR num_hits = '' THEN 0 WHEN regexp_full_match(num_hits, '[0-9,]+') THEN CAST(replace(num_hits, ',', '') AS BIGINT) END) AS hits FROM works GROUP BY work_id),
b AS (SELECT DISTINCT work_id, body FROM work_texts),
t AS (SELECT work_id, unnest(regexp_split_to_array(lower(body), '\s+')) AS term FROM b WHERE work_id IN (SELECT work_id FROM h)),
c AS (SELECT work_id, term, COUNT(*) AS n FROM t WHERE term <> '' GROUP BY ALL),
s AS (SELECT work_id, SUM(n) AS size, ANY_VALUE(hits) AS hits FROM c JOIN h USING (work_id) GROUP BY work_id),
p AS (SELECT work_id, size, hits > (SELECT quantile_cont(hits, 0.5) FROM s) AS popular FROM s)
SELECT term, COUNT(*) AS n_stories,
       SUM(CASE WHEN popular THEN n / size ELSE 0 END) / (SELECT NULLIF(COUNT(*), 0) FROM p WHERE popular) AS popular_share,
       SUM(CASE WHEN popular THEN 0 ELSE n / size END) / (SELECT NULLIF(COUNT(*), 0) FROM p WHERE NOT popular) AS other_share
FROM c JOIN p USING (work_id) GROUP BY term
