-- Every stored body split into its physical lines, numbered from 1.
SELECT work_id, generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no,
       regexp_replace(unnest(string_split(body, chr(10))), chr(13) || '$', '') AS line
FROM work_texts
