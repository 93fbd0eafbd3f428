-- Point counts of works rows on a 30 x 30 grid of kudos against hits.
WITH p AS (SELECT (CASE WHEN num_kudos IS NULL OR num_kudos = '' THEN 0 WHEN regexp_full_match(num_kudos, '[0-9,]+') THEN CAST(replace(num_kudos, ',', '') AS BIGINT) END)::DOUBLE AS x, (CASE WHEN num_hits IS NULL OR num_hits = '' THEN 0 WHEN regexp_full_match(num_hits, '[0-9,]+') THEN CAST(replace(num_hits, ',', '') AS BIGINT) END)::DOUBLE AS y FROM works),
s AS (SELECT MIN(x) AS xlo, MAX(x) AS xhi, MIN(y) AS ylo, MAX(y) AS yhi FROM p WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT CASE WHEN s.xhi = s.xlo THEN 1 ELSE LEAST(floor((p.x - s.xlo) / ((s.xhi - s.xlo) / 30)) + 1, 30) END::INT AS x_bin,
       CASE WHEN s.yhi = s.ylo THEN 1 ELSE LEAST(floor((p.y - s.ylo) / ((s.yhi - s.ylo) / 30)) + 1, 30) END::INT AS y_bin,
       COUNT(*)::BIGINT AS n
FROM p, s WHERE p.x IS NOT NULL AND p.y IS NOT NULL GROUP BY 1, 2
