-- ${rows}_cleaned: the rows of ${rows} with their text under the training rule.
${rows}_cleaned AS (
    SELECT *,
           regexp_replace(regexp_replace(lower(text), '[^a-z0-9_\t-\r ]', '', 'g'), '[\t-\r ]+', ' ', 'g')
               AS text_clean
    FROM ${rows}
),
