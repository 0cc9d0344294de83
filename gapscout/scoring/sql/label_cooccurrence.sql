-- How often two labels share a listing.
WITH pairs AS (
    SELECT a.label AS label_a, b.label AS label_b, count(*) AS pair_count
    FROM held_labels AS a JOIN held_labels AS b USING (src_order)
    WHERE a.label < b.label
    GROUP BY ALL
)
SELECT pairs.*, a.listing_count AS count_a, b.listing_count AS count_b,
       pair_count / (count_a + count_b - pair_count) AS jaccard
FROM pairs JOIN label_reach AS a ON a.label = label_a JOIN label_reach AS b ON b.label = label_b
