-- Every stored text joined to every stored works row of its work.
SELECT w.title, w.author, w.work_id, w.date_updated, w.rating, w.pairing, w.warning, w.complete,
       w.language, w.word_count, w.num_chapters, w.num_comments, w.num_kudos, w.num_bookmarks,
       w.num_hits, t.tags, t.summary, t.publish_date, t.body
FROM works w JOIN work_texts t ON w.work_id = t.work_id
