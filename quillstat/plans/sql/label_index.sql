-- Audience ratings numbered by frequency, most frequent first.
SELECT rating AS label, COUNT(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY COUNT(*) DESC, rating COLLATE "binary") - 1)::INT AS label_index
FROM works GROUP BY rating
