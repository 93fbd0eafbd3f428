-- The per-author analysis table.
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
wy AS (SELECT author, year, AVG(c) AS a FROM wk GROUP BY author, year),
cad AS (SELECT y.author, SUM(y.np)::BIGINT AS total_posts, AVG(y.nb)::DOUBLE AS avg_posts_year,
       AVG(my.a)::DOUBLE AS avg_posts_month, AVG(wy.a)::DOUBLE AS avg_posts_week
       FROM y JOIN my USING (author, year) JOIN wy USING (author, year) GROUP BY y.author),
pop AS (SELECT author, MIN(num_hits)::BIGINT AS min_rating, MAX(num_hits)::BIGINT AS max_rating,
       quantile_cont(num_hits, 0.5)::DOUBLE AS med_rating, AVG(num_hits)::DOUBLE AS avg_rating FROM w GROUP BY author),
j AS (SELECT w.author,
  CASE WHEN w.word_count IS NULL OR w.word_count = '' THEN 0 WHEN regexp_full_match(w.word_count, '[0-9,]+') THEN CAST(replace(w.word_count, ',', '') AS BIGINT) END AS wc,
  CASE WHEN w.num_chapters IS NULL OR w.num_chapters = '' THEN 0 WHEN regexp_full_match(trim(split_part(w.num_chapters, '/', 1)), '[0-9,]+') THEN CAST(replace(trim(split_part(w.num_chapters, '/', 1)), ',', '') AS BIGINT) END AS ch
  FROM works w JOIN work_texts t ON w.work_id = t.work_id),
len AS (SELECT author, MIN(wc)::BIGINT AS min_word_count, MAX(wc)::BIGINT AS max_word_count, AVG(wc)::DOUBLE AS avg_word_count,
  MIN(ch)::BIGINT AS min_paragraph_count, MAX(ch)::BIGINT AS max_paragraph_count, AVG(ch)::DOUBLE AS avg_paragraph_count
  FROM j GROUP BY author), aw AS (SELECT DISTINCT author, work_id FROM works),
wt AS (SELECT DISTINCT work_id, unnest(string_split(freeforms, ', ')) AS tag FROM work_tags WHERE freeforms IS NOT NULL AND freeforms <> ''),
tc AS (SELECT aw.author, wt.tag, COUNT(*) AS n FROM aw JOIN wt ON aw.work_id = wt.work_id WHERE wt.tag <> '' GROUP BY ALL),
rk AS (SELECT author, tag, row_number() OVER (PARTITION BY author ORDER BY n DESC, tag COLLATE "binary") AS rn FROM tc),
tops AS (SELECT a.author, MAX(CASE WHEN rn = 1 THEN tag END) AS tag1, MAX(CASE WHEN rn = 2 THEN tag END) AS tag2,
                MAX(CASE WHEN rn = 3 THEN tag END) AS tag3
         FROM (SELECT DISTINCT author FROM works) a LEFT JOIN rk ON a.author = rk.author GROUP BY a.author),
feat AS (SELECT cad.author, total_posts, avg_posts_year, avg_posts_month, avg_posts_week,
       min_rating, max_rating, med_rating, avg_rating, min_word_count, max_word_count, avg_word_count,
       min_paragraph_count, max_paragraph_count, avg_paragraph_count, tag1, tag2, tag3, ln(avg_rating) AS log_avg_rating
       FROM cad JOIN pop ON cad.author = pop.author JOIN len ON cad.author = len.author
       LEFT JOIN tops ON cad.author = tops.author WHERE avg_rating > 0)
SELECT * FROM feat
