-- The supplied areas whose mean success reaches each interpolated quantile of their group and scope.
WITH supplied AS (
    SELECT * FROM area_supply JOIN area_vectors USING (postal_code, state) WHERE current_supply > 0
), sorted AS (
    SELECT category_group, scope, list(avg_success ORDER BY avg_success) AS successes FROM supplied GROUP BY ALL
), thresholds AS (
    SELECT category_group, scope, quantile,
           quantile * (len(successes) - 1) AS place,
           successes[floor(place)::BIGINT + 1] AS below,
           below + (place - floor(place)) * (successes[ceil(place)::BIGINT + 1] - below) AS success_threshold
    FROM (SELECT *, unnest((SELECT list(quantile) FROM default_quantile)) AS quantile FROM sorted)
)
SELECT category_group, postal_code, state, current_supply, avg_success, success_threshold, scope, quantile
FROM supplied JOIN thresholds USING (category_group, scope)
WHERE avg_success >= success_threshold - 1e-9
