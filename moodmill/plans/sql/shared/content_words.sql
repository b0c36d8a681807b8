-- content_words: each use of a word that is neither very short nor a stop word, in a known class.
-- include documents
pieces AS (SELECT storage_id, prediction, day, unnest(string_split(text_clean, ' ')) AS word FROM classified),
content_words AS (
    SELECT * FROM pieces WHERE length(word) >= 3 AND word NOT IN (SELECT lower(word) FROM stop_words)
),
