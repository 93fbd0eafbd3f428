-- Spread of story length per author over works with a stored text.
WITH j AS (SELECT w.author,
  CASE WHEN w.word_count IS NULL OR w.word_count = '' THEN 0 WHEN regexp_full_match(w.word_count, '[0-9,]+') THEN CAST(replace(w.word_count, ',', '') AS BIGINT) END AS wc,
  CASE WHEN w.num_chapters IS NULL OR w.num_chapters = '' THEN 0 WHEN regexp_full_match(trim(split_part(w.num_chapters, '/', 1)), '[0-9,]+') THEN CAST(replace(trim(split_part(w.num_chapters, '/', 1)), ',', '') AS BIGINT) END AS ch
  FROM works w JOIN work_texts t ON w.work_id = t.work_id),
len AS (SELECT author, MIN(wc)::BIGINT AS min_word_count, MAX(wc)::BIGINT AS max_word_count, AVG(wc)::DOUBLE AS avg_word_count,
  MIN(ch)::BIGINT AS min_paragraph_count, MAX(ch)::BIGINT AS max_paragraph_count, AVG(ch)::DOUBLE AS avg_paragraph_count
  FROM j GROUP BY author)
SELECT * FROM len
