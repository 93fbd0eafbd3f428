-- A lossless CSV round trip gives back every work_texts row unchanged.
SELECT * FROM work_texts
