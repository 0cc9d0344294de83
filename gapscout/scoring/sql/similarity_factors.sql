-- The features that add most and least to each area's similarity.
WITH parts AS (
    SELECT category_group, postal_code, state, feature,
           sum(z * z) OVER pair AS area_squares, sum(anchor_z * anchor_z) OVER pair AS ideal_squares,
           CASE WHEN least(area_squares, ideal_squares) < 1e-24 THEN 0
                ELSE z * anchor_z / sqrt(area_squares * ideal_squares) END AS part
    FROM feature_zscores JOIN anchor_profiles USING (feature)
    WINDOW pair AS (PARTITION BY category_group, postal_code, state)
)
SELECT category_group, postal_code, state, sum(part) AS similarity_score,
       last(feature ORDER BY round(part, 9), feature) AS strongest_feature, max(part) AS strongest_part,
       first(feature ORDER BY round(part, 9), feature) AS weakest_feature, min(part) AS weakest_part
FROM parts
GROUP BY ALL
