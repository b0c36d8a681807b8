WITH
-- include documents
-- include spikes
days AS (SELECT day, n_docs, n_negativo, baseline, z, is_spike FROM spikes)
SELECT * FROM days
