WITH
-- include full_model
features AS (SELECT * FROM comments_terms JOIN model_idf USING (bucket))
SELECT id, bucket, tf::INTEGER AS tf, tf * idf AS tfidf FROM features
