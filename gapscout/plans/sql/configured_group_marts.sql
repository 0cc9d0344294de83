-- The marts of the catalog's usable groups.
SELECT * FROM unclustered_marts(default_groups => usable_groups)
