-- The default marts after the one for shopping was published again.
SELECT * FROM unclustered_marts WHERE category_group <> 'shopping'
UNION ALL
SELECT * FROM unclustered_marts(default_quantile => rerun_quantile) WHERE category_group = 'shopping'
