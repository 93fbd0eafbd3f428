-- All combinations of the narrow what-if levels.
SELECT a.level AS total_posts, b.level AS avg_posts_year, c.level AS avg_word_count, d.level AS avg_paragraph_count
FROM scenario_levels a, scenario_levels b, scenario_levels c, scenario_levels d
WHERE a.grid = 'narrow' AND b.grid = 'narrow' AND c.grid = 'narrow' AND d.grid = 'narrow'
  AND a.feature = 'total_posts' AND b.feature = 'avg_posts_year' AND c.feature = 'avg_word_count' AND d.feature = 'avg_paragraph_count'
