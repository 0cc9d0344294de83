-- The category groups that get a mart by default, and their labels.
SELECT * FROM (VALUES
    ('restaurants_food', ['Restaurants', 'Food']),
    ('shopping', ['Shopping']),
    ('health_medical', ['Health & Medical']),
    ('beauty_spas', ['Beauty & Spas']),
    ('bars_nightlife', ['Bars', 'Nightlife'])
) AS groups(category_group, labels)
