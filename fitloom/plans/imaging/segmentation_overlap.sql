WITH sound AS (
    SELECT * FROM image_files
    WHERE nx > 0 AND ny > 0 AND nz > 0 AND len(voxels) = nx::HUGEINT * ny * nz
        AND len(list_filter(voxels, lambda value: isfinite(value))) = len(voxels)
), voxels AS (
    SELECT case_id, model.kind AS model, unnest(model.voxels)::DOUBLE AS value, unnest(mask.voxels) <> 0 AS marked
    FROM sound model JOIN sound mask USING (case_id, nx, ny, nz)
    WHERE model.kind IN ('prob_a', 'prob_b') AND mask.kind = 'mask'
), counts AS (
    SELECT case_id, model, count(*) FILTER (value > 0.5) AS found, count(*) FILTER (marked) AS drawn,
        count(*) FILTER (value > 0.5 AND marked) AS shared
    FROM voxels GROUP BY ALL
)
SELECT case_id, model, 2 * shared / (found + drawn + 0.001::DOUBLE) AS dice,
    shared / nullif(found, 0) AS case_precision, shared / nullif(drawn, 0) AS case_recall,
    avg(dice) OVER cases AS mean_dice, avg(case_precision) OVER cases AS mean_precision,
    avg(case_recall) OVER cases AS mean_recall, mean_dice / (2 - mean_dice) AS jaccard
FROM counts WINDOW cases AS (PARTITION BY model)
