-- Each group's anchors.
SELECT * EXCLUDE (scope, quantile) FROM quantile_anchors
