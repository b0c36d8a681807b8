-- The model of all labelled comments, named model.
-- include bronze
-- include terms rows=comments
-- include model name=model train=labelled terms=comments_terms smoothing=1
