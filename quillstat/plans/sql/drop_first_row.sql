-- All works rows except the first in (work_id, then every stored text column) order, nulls first.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (ORDER BY work_id NULLS FIRST, title NULLS FIRST, author NULLS FIRST,
      date_updated NULLS FIRST, rating NULLS FIRST, pairing NULLS FIRST, warning NULLS FIRST,
      complete NULLS FIRST, language NULLS FIRST, word_count NULLS FIRST, num_chapters NULLS FIRST,
      num_comments NULLS FIRST, num_kudos NULLS FIRST, num_bookmarks NULLS FIRST, num_hits NULLS FIRST) AS rn
  FROM works) WHERE rn > 1
