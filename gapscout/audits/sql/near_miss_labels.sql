-- The category items that keep listings out of a group only by their case or a semicolon.
WITH items AS (SELECT categories, unnest(list_distinct(categories)) AS item FROM clean_listings)
SELECT category_group, item, count(*) AS listing_count
FROM items JOIN default_groups ON NOT list_has_any(categories, labels)
WHERE list_has_any(
    regexp_split_to_array(lower(item), '[\pZ\t-\r\x85]*;[\pZ\t-\r\x85]*'), [lower(name) FOR name IN labels]
)
GROUP BY ALL
