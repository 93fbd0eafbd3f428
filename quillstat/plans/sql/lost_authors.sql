-- Authors who lack a dated work, a text or hits.
SELECT author, COUNT(*) AS n_rows, COUNT(COALESCE(TRY_STRPTIME(date_updated, '%d %b %Y'), TRY_STRPTIME(date_updated, '%d %B %Y'))) = 0 AS no_date,
       NOT bool_or(work_id IN (SELECT work_id FROM work_texts)) AS no_text,
       COALESCE(MAX(CASE WHEN num_hits IS NULL OR num_hits = '' THEN 0 WHEN regexp_full_match(num_hits, '[0-9,]+') THEN CAST(replace(num_hits, ',', '') AS BIGINT) END), 0) = 0 AS no_hits
FROM works GROUP BY author HAVING no_date OR no_text OR no_hits
