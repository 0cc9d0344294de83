-- The three most similar anchors of each group's hundred best other areas.
WITH prospects AS (
    SELECT * FROM score_breakdown ANTI JOIN anchor_areas USING (category_group, postal_code, state)
    QUALIFY row_number() OVER (PARTITION BY category_group ORDER BY score_rank) <= 100
), anchors AS (
    SELECT category_group, postal_code AS anchor_postal_code, state AS anchor_state, avg_success, z AS anchor_z
    FROM anchor_areas JOIN area_vectors USING (postal_code, state)
), pairs AS (
    SELECT *,
           CASE WHEN least(list_dot_product(z, z), list_dot_product(anchor_z, anchor_z)) < 1e-24 THEN 0
                ELSE list_cosine_similarity(z, anchor_z) END AS similarity
    FROM prospects JOIN area_vectors USING (postal_code, state) JOIN anchors USING (category_group)
)
SELECT category_group, postal_code, state,
       row_number() OVER (PARTITION BY category_group, postal_code, state
                          ORDER BY round(similarity, 9) DESC, anchor_postal_code, anchor_state) AS match_rank,
       score_rank, anchor_postal_code, anchor_state, similarity, avg_success AS anchor_success
FROM pairs
QUALIFY match_rank <= 3
