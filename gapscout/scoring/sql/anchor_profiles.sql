-- The mean of each feature over a group's anchors, beside its moments over all areas.
SELECT category_group, feature, count(*) AS anchor_count, avg(value) AS anchor_mean,
       any_value(mean) AS overall_mean, any_value(deviation) AS overall_deviation, avg(z) AS anchor_z
FROM anchor_areas JOIN feature_zscores USING (postal_code, state)
GROUP BY category_group, feature
