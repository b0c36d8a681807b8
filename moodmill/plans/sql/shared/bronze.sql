-- comments: the bronze rows with a text. labelled: those of them with a valid hand label.
-- include timed rows=bronze_comments
comments AS (
    SELECT id, texto AS text, lower(sentimiento) AS label, written_at
    FROM bronze_comments_timed
    WHERE texto IS NOT NULL
),
labelled AS (SELECT * FROM comments WHERE label IN ('positivo', 'negativo', 'neutral')),
