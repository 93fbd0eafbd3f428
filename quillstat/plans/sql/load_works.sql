-- Typed works rows with a problem flag for unparsable dates and malformed counts.
SELECT title, author, work_id,
       COALESCE(TRY_STRPTIME(date_updated, '%d %b %Y'), TRY_STRPTIME(date_updated, '%d %B %Y'))::DATE AS date_updated,
       rating, pairing, warning, complete, language,
       CASE WHEN word_count IS NULL OR word_count = '' THEN 0 WHEN regexp_full_match(word_count, '[0-9,]+') THEN CAST(replace(word_count, ',', '') AS BIGINT) END AS word_count,
       CASE WHEN trim(split_part(num_chapters, '/', 1)) IS NULL OR trim(split_part(num_chapters, '/', 1)) = '' THEN 0 WHEN regexp_full_match(trim(split_part(num_chapters, '/', 1)), '[0-9,]+') THEN CAST(replace(trim(split_part(num_chapters, '/', 1)), ',', '') AS BIGINT) END AS num_chapters,
       CASE WHEN num_comments IS NULL OR num_comments = '' THEN 0 WHEN regexp_full_match(num_comments, '[0-9,]+') THEN CAST(replace(num_comments, ',', '') AS BIGINT) END AS num_comments, CASE WHEN num_kudos IS NULL OR num_kudos = '' THEN 0 WHEN regexp_full_match(num_kudos, '[0-9,]+') THEN CAST(replace(num_kudos, ',', '') AS BIGINT) END AS num_kudos,
       CASE WHEN num_bookmarks IS NULL OR num_bookmarks = '' THEN 0 WHEN regexp_full_match(num_bookmarks, '[0-9,]+') THEN CAST(replace(num_bookmarks, ',', '') AS BIGINT) END AS num_bookmarks, CASE WHEN num_hits IS NULL OR num_hits = '' THEN 0 WHEN regexp_full_match(num_hits, '[0-9,]+') THEN CAST(replace(num_hits, ',', '') AS BIGINT) END AS num_hits,
       CASE WHEN date_updated IS NOT NULL
                 AND COALESCE(TRY_STRPTIME(date_updated, '%d %b %Y'), TRY_STRPTIME(date_updated, '%d %B %Y')) IS NULL
            THEN 'date_updated'
            WHEN NOT (regexp_full_match(COALESCE(word_count, ''), '[0-9,]*') AND regexp_full_match(COALESCE(num_chapters, ''), '[0-9,]*')
                      AND regexp_full_match(COALESCE(num_comments, ''), '[0-9,]*') AND regexp_full_match(COALESCE(num_kudos, ''), '[0-9,]*')
                      AND regexp_full_match(COALESCE(num_bookmarks, ''), '[0-9,]*') AND regexp_full_match(COALESCE(num_hits, ''), '[0-9,]*'))
            THEN 'count' END AS problem
FROM works
