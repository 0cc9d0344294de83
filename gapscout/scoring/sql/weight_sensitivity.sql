-- Each area's ranks under the weightings, in percent, that lie near the default one.
WITH weightings AS (
    SELECT list({'a': a, 'b': b, 'c': 100 - a - b})
    FROM (SELECT a, unnest(generate_series(15, 35, 5)) AS b FROM generate_series(50, 70, 5) AS shares(a))
    WHERE 100 - a - b BETWEEN 5 AND 25
), ranks AS (
    SELECT *, (w.a * similarity_norm + w.b * (1 - density_norm) + w.c * population_norm) / 100 AS score,
           row_number() OVER (PARTITION BY category_group, w ORDER BY round(score, 9) DESC, postal_code, state) AS place
    FROM (SELECT *, unnest((FROM weightings)) AS w FROM score_breakdown)
)
SELECT category_group, postal_code, state, score_rank, min(place) AS best_rank, max(place) AS worst_rank,
       count(*) FILTER (place <= 10) AS top_ten_count
FROM ranks
GROUP BY ALL
