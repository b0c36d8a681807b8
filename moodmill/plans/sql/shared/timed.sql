-- ${rows}_timed: the rows of ${rows} with their ISO-8601 text ingested_at read as the UTC timestamp written_at.
${rows}_timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(ingested_at AS TIMESTAMP)
                WHEN regexp_full_match(ingested_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN make_timestamp(epoch_us(try_cast(ingested_at AS TIMESTAMPTZ)))
           END AS written_at
    FROM ${rows}
),
