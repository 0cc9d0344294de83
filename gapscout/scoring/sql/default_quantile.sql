-- The share of a group's supplied areas that do worse than its anchors.
SELECT 0.95::DOUBLE AS quantile
