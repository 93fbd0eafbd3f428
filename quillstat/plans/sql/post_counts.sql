-- Works rows per author.
SELECT author, COUNT(*)::BIGINT AS n_posts FROM works GROUP BY author
