-- Stored tag strings as literal ', '-split arrays; empty or null gives an empty array.
SELECT work_id,
       CASE WHEN warnings IS NULL OR warnings = '' THEN []::VARCHAR[] ELSE string_split(warnings, ', ') END AS warnings,
       CASE WHEN relationships IS NULL OR relationships = '' THEN []::VARCHAR[] ELSE string_split(relationships, ', ') END AS relationships,
       CASE WHEN characters IS NULL OR characters = '' THEN []::VARCHAR[] ELSE string_split(characters, ', ') END AS characters,
       CASE WHEN freeforms IS NULL OR freeforms = '' THEN []::VARCHAR[] ELSE string_split(freeforms, ', ') END AS freeforms
FROM work_tags
