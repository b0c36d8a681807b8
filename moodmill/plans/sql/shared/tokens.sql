-- ${rows}_tokens: one row per token of ${rows}_cleaned that is not in ${stop}.
${rows}_split AS (
    SELECT id,
           CASE WHEN regexp_full_match(text_clean, '[\t-\r ]+') THEN []
                ELSE regexp_split_to_array(regexp_replace(text_clean, '[\t-\r ]+\z', ''), '[\t-\r ]')
           END AS all_tokens
    FROM ${rows}_cleaned
),
${rows}_tokens AS MATERIALIZED (
    SELECT *
    FROM (SELECT id, unnest(all_tokens) AS token, generate_subscripts(all_tokens, 1) AS place FROM ${rows}_split)
    WHERE token NOT IN (SELECT lower(word) FROM ${stop})
),
