-- ${rows}_hashes: the 32-bit MurmurHash3, seed 42, of each distinct token of ${rows}_tokens.
-- Tokens are ASCII, so their characters are their bytes. ${rows}_terms: token counts per id and bucket.
${rows}_blocks AS (
    SELECT token,
           range(1, length(token) + 2, 4)
               .list_transform(lambda at_byte: list_sum(
                   [ascii(substr(token, at_byte + i, 1))::BIGINT << (8 * i) FOR i IN range(4)])::UBIGINT)
               .list_transform(lambda k: k * 3432918353::UBIGINT % 4294967296)
               .list_transform(lambda k: ((k << 15) | (k >> 17)) % 4294967296 * 461845907 % 4294967296)
               AS blocks
    FROM (SELECT DISTINCT token FROM ${rows}_tokens)
),
${rows}_mixed AS MATERIALIZED (
    SELECT token,
           list_reduce(
               list_prepend(42::UBIGINT, blocks[:-2]),
               lambda h, k: (((xor(h, k) << 13) | (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296
           ).xor(blocks[-1]).xor(length(token)::UBIGINT) AS h0
    FROM ${rows}_blocks
),
${rows}_hashes AS MATERIALIZED (
    SELECT token,
           xor(h0, h0 >> 16) * 2246822507 % 4294967296 AS h1,
           xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2,
           xor(h2, h2 >> 16)::BIGINT AS hash,
           (hash % 16384)::INTEGER AS bucket
    FROM ${rows}_mixed
),
${rows}_terms AS MATERIALIZED (
    SELECT id, bucket, count(*) AS tf FROM ${rows}_tokens JOIN ${rows}_hashes USING (token) GROUP BY ALL
),
