WITH models AS (
    SELECT * FROM image_files
    WHERE kind IN ('prob_a', 'prob_b') AND nx > 0 AND ny > 0 AND nz > 0 AND len(voxels) = nx::HUGEINT * ny * nz
        AND len(list_filter(voxels, lambda value: isfinite(value))) = len(voxels)
    QUALIFY count(DISTINCT [nx, ny, nz]) OVER (PARTITION BY case_id) = 1
), votes AS (
    SELECT case_id, nx, ny, nz, place, count(*)::INT AS n_models, (avg(value::DOUBLE) > 0.5)::INT AS marked
    FROM (SELECT case_id, nx, ny, nz, unnest(voxels) AS value, generate_subscripts(voxels, 1) AS place FROM models)
    GROUP BY ALL
)
SELECT case_id, n_models, nx, ny, nz, list(marked ORDER BY place) AS predicted_mask, sum(marked)::BIGINT AS n_foreground
FROM votes GROUP BY ALL
