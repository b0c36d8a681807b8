-- model_scores: what the model of all labelled comments makes of each line of the feed.
-- include full_model
-- include feed
-- include terms rows=lines
-- include scores name=model rows=lines terms=lines_terms
