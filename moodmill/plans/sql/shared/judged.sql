-- judged: the stored documents whose id and text are those of a labelled comment.
-- include bronze
judged AS (
    SELECT predictions.*, label
    FROM predictions JOIN labelled ON comment_id = id AND text_original = text
),
