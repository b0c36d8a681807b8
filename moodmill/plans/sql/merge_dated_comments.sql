WITH
-- include timed rows=bronze_comments
sent AS (
    SELECT *
    FROM dated_comments
    WHERE id IS NOT NULL AND regexp_full_match(fecha, '\d{4}-\d\d-\d\d') AND try_cast(fecha AS DATE) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fecha DESC, texto DESC NULLS LAST, sentimiento DESC NULLS LAST) = 1
)
SELECT coalesce(kept.id, sent.id) AS id,
       if(sent.id IS NULL, kept.texto, sent.texto) AS texto,
       if(sent.id IS NULL, kept.sentimiento, sent.sentimiento) AS sentimiento,
       if(kept.id IS NULL, sent.fecha::TIMESTAMP, kept.written_at) AS ingested_at,
       CASE WHEN kept.id IS NULL THEN 'inserted'
            WHEN sent.id IS NULL THEN 'unchanged'
            WHEN kept.texto IS DISTINCT FROM sent.texto THEN 'updated'
            WHEN kept.sentimiento IS DISTINCT FROM sent.sentimiento THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM bronze_comments_timed AS kept FULL JOIN sent ON kept.id = sent.id
