WITH
-- include feed
fields AS (
    SELECT regexp_extract(record_text, '\A("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)\z', ['text', 'label'])
               AS field
    FROM csv_records
    WHERE record_no > 0
),
-- Cleaning deletes quotes, so a text need not be unquoted.
train AS MATERIALIZED (
    SELECT row_number() OVER () AS id, field.text AS text, trim(lower(field.label), '"') AS label
    FROM fields
    WHERE field.text NOT IN ('', '""') AND regexp_full_match(lower(field.label), '"?(positivo|negativo|neutral)"?')
),
-- include terms rows=train
-- include terms rows=lines
-- include model name=model train=train terms=train_terms smoothing=1
-- include scores name=model rows=lines terms=lines_terms
records AS (SELECT * FROM deliveries JOIN model_scores USING (id))
SELECT event_at::DATE AS day, prediction, count(*) AS n_docs FROM records GROUP BY ALL
