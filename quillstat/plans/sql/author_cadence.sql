-- Posting cadence per author, counted in buckets.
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
), b AS (
  SELECT author, year(date_updated)::INT AS year, month(date_updated)::INT AS month,
         ((dayofyear(date_updated) - 1) // 7 + 1)::INT AS week, COUNT(*)::BIGINT AS n_posts
  FROM w WHERE date_updated IS NOT NULL GROUP BY ALL
),
y AS (SELECT author, year, COUNT(*) AS nb, SUM(n_posts) AS np FROM b GROUP BY author, year),
m AS (SELECT author, year, month, COUNT(*) AS c FROM b GROUP BY author, year, month),
wk AS (SELECT author, year, week, COUNT(*) AS c FROM b GROUP BY author, year, week),
my AS (SELECT author, year, AVG(c) AS a FROM m GROUP BY author, year),
wy AS (SELECT author, year, AVG(c) AS a FROM wk GROUP BY author, year)
SELECT y.author, SUM(y.np)::BIGINT AS total_posts, AVG(y.nb)::DOUBLE AS avg_posts_year,
       AVG(my.a)::DOUBLE AS avg_posts_month, AVG(wy.a)::DOUBLE AS avg_posts_week
FROM y JOIN my USING (author, year) JOIN wy USING (author, year)
GROUP BY y.author
