WITH
-- include documents
texts AS (SELECT prediction, [word FOR word IN string_split(text_clean, ' ') IF word != ''] AS words FROM classified),
phrases AS (
    SELECT prediction, unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase FROM texts
),
counts AS (SELECT prediction, phrase, count(*) AS n_uses FROM phrases GROUP BY ALL)
SELECT prediction,
       (row_number() OVER (PARTITION BY prediction ORDER BY n_uses DESC, phrase))::INTEGER AS phrase_rank,
       phrase, n_uses
FROM counts
QUALIFY phrase_rank <= 50
