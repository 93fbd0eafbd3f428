-- Thirty equal-width bins of hits, empty bins included.
WITH w AS (
  SELECT title, author, work_id, rating, pairing, warning, complete, language,
         COALESCE(TRY_STRPTIME(date_updated, '%d %b %Y'), TRY_STRPTIME(date_updated, '%d %B %Y'))::DATE AS date_updated,
         CASE WHEN word_count IS NULL OR word_count = '' THEN 0 WHEN regexp_full_match(word_count, '[0-9,]+') THEN CAST(replace(word_count, ',', '') AS BIGINT) END AS word_count,
         CASE WHEN num_chapters IS NULL OR num_chapters = '' THEN 0 WHEN regexp_full_match(trim(split_part(num_chapters, '/', 1)), '[0-9,]+') THEN CAST(replace(trim(split_part(num_chapters, '/', 1)), ',', '') AS BIGINT) END AS num_chapters,
         CASE WHEN num_comments IS NULL OR num_comments = '' THEN 0 WHEN regexp_full_match(num_comments, '[0-9,]+') THEN CAST(replace(num_comments, ',', '') AS BIGINT) END AS num_comments,
         CASE WHEN num_kudos IS NULL OR num_kudos = '' THEN 0 WHEN regexp_full_match(num_kudos, '[0-9,]+') THEN CAST(replace(num_kudos, ',', '') AS BIGINT) END AS num_kudos,
         CASE WHEN num_bookmarks IS NULL OR num_bookmarks = '' THEN 0 WHEN regexp_full_match(num_bookmarks, '[0-9,]+') THEN CAST(replace(num_bookmarks, ',', '') AS BIGINT) END AS num_bookmarks,
         CASE WHEN num_hits IS NULL OR num_hits = '' THEN 0 WHEN regexp_full_match(num_hits, '[0-9,]+') THEN CAST(replace(num_hits, ',', '') AS BIGINT) END AS num_hits
  FROM works
),
s AS (SELECT MIN(num_hits)::DOUBLE AS lo, MAX(num_hits)::DOUBLE AS hi, COUNT(*) AS n FROM w),
k AS (SELECT CASE WHEN hi > lo THEN 30 ELSE 1 END AS k, lo, hi, n, CASE WHEN hi > lo THEN (hi - lo) / 30 ELSE 0 END AS width FROM s),
c AS (SELECT CASE WHEN k.width = 0 THEN 1 ELSE LEAST(floor((num_hits - k.lo) / k.width) + 1, k.k) END::INT AS bin, COUNT(*) AS n
      FROM w, k GROUP BY 1),
g AS (SELECT range::INT AS bin FROM k, range(1, k.k + 1))
SELECT g.bin, k.lo + (g.bin - 1) * k.width AS lower, k.lo + g.bin * k.width AS upper, COALESCE(c.n, 0)::BIGINT AS n,
       CASE WHEN k.width > 0 THEN COALESCE(c.n, 0) / (k.n * k.width) END::DOUBLE AS density
FROM g CROSS JOIN k LEFT JOIN c ON g.bin = c.bin
