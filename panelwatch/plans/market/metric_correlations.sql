WITH found AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, count(*) AS n_pairs,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b ON a.code = b.code AND a.target_date = b.target_date AND a.slot < b.slot
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY a.metric, b.metric
)
SELECT metric_a, metric_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM (SELECT a.metric AS metric_a, b.metric AS metric_b FROM catalog a JOIN catalog b ON a.slot < b.slot)
LEFT JOIN found USING (metric_a, metric_b)
