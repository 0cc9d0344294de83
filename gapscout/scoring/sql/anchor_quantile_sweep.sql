-- Anchors, mean score and the kept top ten of each group for each swept quantile.
WITH anchors AS (
    SELECT category_group, quantile, success_threshold, count(*) AS anchor_count
    FROM quantile_anchors(default_quantile => swept_quantiles)
    GROUP BY ALL
)
SELECT category_group, (100 * quantile)::INTEGER AS anchor_percentile, success_threshold, anchor_count,
       avg(swept.opportunity_score) AS mean_score,
       count(*) FILTER (swept.score_rank <= 10 AND usual.score_rank <= 10) AS top_ten_kept
FROM area_scores(default_quantile => swept_quantiles) AS swept
JOIN score_breakdown AS usual USING (category_group, postal_code, state)
JOIN anchors USING (category_group, quantile)
GROUP BY ALL
