-- Scenario rows that keep the key, not-null and length rules.
SELECT metric_id, metric_type, metric_desc FROM scenarios
WHERE metric_id IS NOT NULL AND length(metric_type) <= 32 AND (metric_desc IS NULL OR length(metric_desc) <= 256)
