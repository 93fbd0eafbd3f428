-- Thirty equal-width bins of log10 hits over rows with hits, with log10 counts.
WITH v AS (SELECT log10(h) AS v FROM (SELECT (CASE WHEN num_hits IS NULL OR num_hits = '' THEN 0 WHEN regexp_full_match(num_hits, '[0-9,]+') THEN CAST(replace(num_hits, ',', '') AS BIGINT) END) AS h FROM works) WHERE h > 0),
k AS (SELECT CASE WHEN MAX(v) > MIN(v) THEN 30 ELSE 1 END AS k, MIN(v) AS lo, COUNT(*) AS n,
             CASE WHEN MAX(v) > MIN(v) THEN (MAX(v) - MIN(v)) / 30 ELSE 0 END AS width FROM v),
c AS (SELECT CASE WHEN k.width = 0 THEN 1 ELSE LEAST(floor((v - k.lo) / k.width) + 1, k.k) END::INT AS bin, COUNT(*) AS n
      FROM v, k GROUP BY 1),
g AS (SELECT range::INT AS bin FROM k, range(1, k.k + 1))
SELECT g.bin, k.lo + (g.bin - 1) * k.width AS lower, k.lo + g.bin * k.width AS upper, COALESCE(c.n, 0)::BIGINT AS n,
       CASE WHEN k.width > 0 THEN COALESCE(c.n, 0) / (k.n * k.width) END::DOUBLE AS density,
       CASE WHEN COALESCE(c.n, 0) > 0 THEN log10(c.n) END::DOUBLE AS log10_n
FROM g CROSS JOIN k LEFT JOIN c ON g.bin = c.bin
