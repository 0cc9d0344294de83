-- The groups of the catalog that can have a mart.
SELECT category_group, labels FROM group_catalog_check JOIN category_groups USING (group_id) WHERE status = 'ok'
