WITH
plain AS (SELECT id, texto AS text FROM bronze_comments),
-- strip_accents stops at a NUL character, which cleaning deletes anyway.
folded AS (SELECT id, strip_accents(replace(texto, chr(0), '')) AS text FROM bronze_comments),
-- include cleaned rows=plain
-- include cleaned rows=folded
stripped AS (
    SELECT id, regexp_replace(text, '\A[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g') AS text FROM plain
)
SELECT id,
       plain_cleaned.text_clean,
       lower(regexp_replace(stripped.text, '[^A-Za-z0-9_\t-\r ]', '', 'g')) AS text_adhoc,
       folded_cleaned.text_clean AS text_folded
FROM plain_cleaned JOIN folded_cleaned USING (id) JOIN stripped USING (id)
