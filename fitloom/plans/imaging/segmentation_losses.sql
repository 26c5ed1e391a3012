WITH sound AS (
    SELECT * FROM image_files
    WHERE nx > 0 AND ny > 0 AND nz > 0 AND len(voxels) = nx::HUGEINT * ny * nz
        AND len(list_filter(voxels, lambda value: isfinite(value))) = len(voxels)
), voxels AS (
    SELECT case_id, model.kind AS model, unnest(model.voxels)::DOUBLE AS value, unnest(mask.voxels) <> 0 AS marked
    FROM sound model JOIN sound mask USING (case_id, nx, ny, nz)
    WHERE model.kind IN ('prob_a', 'prob_b') AND mask.kind = 'mask'
), chances AS (
    SELECT case_id, model, marked::INT AS t, least(greatest(value, 0), 1) AS p,
        CASE WHEN marked THEN p ELSE 1 - p END AS c, least(greatest(c, 0.001), 0.999) AS tempered
    FROM voxels
)
SELECT case_id, model, 1 - (2 * sum(p * t) + 1) / (sum(p * p) + sum(t) + 1) AS soft_dice,
    ln(cosh(soft_dice)) AS log_cosh_dice,
    avg(-ln(greatest(c, exp(-100)))) AS cross_entropy,
    avg(-((1 - tempered) ** 2) * ln(tempered)) AS focal,
    soft_dice + cross_entropy AS dice_cross_entropy, soft_dice + focal AS dice_focal
FROM chances GROUP BY case_id, model
