WITH
-- include bronze
-- include terms rows=labelled
words AS (
    SELECT hash, count(*) AS n_uses FROM labelled_tokens JOIN labelled_hashes USING (token) GROUP BY token, hash
),
placed AS (
    SELECT *, hash % (1 << n_bits) AS bucket, count(*) OVER (PARTITION BY n_bits, bucket) > 1 AS collides
    FROM (SELECT *, unnest([12, 14, 16, 18, 20]) AS n_bits FROM words)
)
SELECT n_bits,
       count(*) AS n_words,
       count(DISTINCT bucket) AS n_buckets_used,
       count(*) FILTER (collides) AS n_colliding,
       sum(if(collides, n_uses, 0)) / sum(n_uses) AS colliding_share
FROM placed
GROUP BY n_bits
