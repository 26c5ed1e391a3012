"""Pipeline evaluation on subsets of the data: successive halving, learning curves and out-of-fold prediction.

Rows are sampled by a hash of their group, such as a host with all its listings, so results do not depend on the
partitioning. Samples are nested: a larger fraction always contains the smaller ones.
"""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import create_local_df
from fitloom.functions.numbers import (
    TIE_DECIMALS,
    ColumnOrName,
    as_column,
    finite_or_default,
)
from fitloom.models.tuning import Setting, Sweep, fold_of
from fitloom.operators.relational import union_tagged
from fitloom.session import map_concurrently
from fitloom.storage import materialize

HALVING_SCHEMA = (
    "setting_no int, heat_no int, share double, loss double, place int, is_best boolean"
)
LEARNING_CURVE_SCHEMA = (
    "share double, n_rows bigint, train_loss double, test_loss double"
)


def is_in_sample(group: ColumnOrName, fraction: float) -> Column:
    """Return whether a group is sampled. Null groups always are.

    Uses the second 32 bits of the group's MD5 hash, so sampling is independent of fold assignment.
    """
    digest = F.md5(as_column(group).cast("string"))
    return (
        F.zeroifnull(F.conv(F.substring(digest, 9, 8), 16, 10).cast("long"))
        < fraction * 2**32
    )


def successive_halving(
    pipeline: Pipeline,
    grid: Sequence[Setting],
    train: DataFrame,
    test: DataFrame,
    group: ColumnOrName,
    loss: Column,
    factor: int = 3,
) -> DataFrame:
    """Search ``grid`` in rounds, fitting only the last few candidates on all rows (Jamieson and Talwalkar, 2016).

    Each round uses ``factor`` times the training rows of the previous round and the best ``1 / factor`` of its
    settings, so 81 settings cost about as much as 12 full fits. Every fit is evaluated with the aggregate ``loss`` on
    all of ``test``.

    Return one row per ``setting_no`` and round (``heat_no``) in which it ran, with the sample fraction (``share``),
    ``loss`` and rank (``place``). Ties go to the first setting. A setting without a finite loss, for example because
    the sample was too small to fit it, is unranked and advances to the next round. ``is_best`` marks the top setting
    of the final round.
    """
    if factor < 2 or not grid:
        raise ValueError("A race needs a setting and a factor of at least two.")
    train, test, candidates, results = (
        materialize(train),
        materialize(test),
        list(range(len(grid))),
        [],
    )
    n_rounds = next(n for n in range(1, len(grid) + 1) if factor**n >= len(grid))
    for round_no in range(1, n_rounds + 1):
        fraction = 1 / factor ** (n_rounds - round_no)
        sweep = Sweep.fit(
            pipeline,
            [grid[setting_no] for setting_no in candidates],
            train.filter(is_in_sample(group, fraction)),
        )
        losses = {
            candidates[index]: value
            for index, value in sweep.evaluate(
                test, loss=_finite_or_null(loss)
            ).collect()
        }
        ranked = sorted(
            (round(value, TIE_DECIMALS), setting_no)
            for setting_no, value in losses.items()
            if value is not None
        )
        ranks = {setting_no: rank for rank, (_, setting_no) in enumerate(ranked, 1)}
        for setting_no in candidates:
            rank = ranks.get(setting_no)
            results.append(
                (
                    setting_no,
                    round_no,
                    fraction,
                    losses[setting_no],
                    rank,
                    round_no == n_rounds and rank == 1,
                )
            )
        candidates = [
            setting_no
            for setting_no in candidates
            if ranks.get(setting_no, 0) <= math.ceil(len(ranks) / factor)
        ]
    return create_local_df(train.sparkSession, results, HALVING_SCHEMA)


def learning_curve(
    pipeline: Pipeline,
    train: DataFrame,
    test: DataFrame,
    group: ColumnOrName,
    loss: Column,
    fractions: Sequence[float],
) -> DataFrame:
    """Fit on each fraction (``share``) of the groups and return its ``n_rows``, ``train_loss`` and ``test_loss``.

    More data helps while the test loss is still falling; once the two losses converge, only a different model will.
    Non-finite losses are returned as null.
    """
    if not all(0 < fraction <= 1 for fraction in fractions):
        raise ValueError("A share must lie above 0 and at most at 1.")
    train, test = materialize(train), materialize(test)

    def evaluate_fraction(fraction: float) -> tuple:
        sample_df = train.filter(is_in_sample(group, fraction))
        model = pipeline.fit(sample_df)
        losses = (
            model.transform(df).agg(_finite_or_null(loss)).first()[0]
            for df in (sample_df, test)
        )
        return float(fraction), sample_df.count(), *losses

    points = map_concurrently(train.sparkSession, evaluate_fraction, fractions)
    return create_local_df(train.sparkSession, points.values(), LEARNING_CURVE_SCHEMA)


def predict_out_of_fold(
    pipeline: Pipeline,
    rows: DataFrame,
    group: ColumnOrName,
    n_folds: int,
    *columns: ColumnOrName,
) -> DataFrame:
    """Return each row's ``fold_no`` and its ``columns`` from the pipeline fitted on all other folds.

    A row's label never leaks into its own prediction, so the results can be used to train a stacked model or to flag
    rows with large residuals for review.
    """
    if n_folds < 2:
        raise ValueError("Predicting out of fold needs at least two folds.")
    rows, fold = materialize(rows), fold_of(group, n_folds)

    def predict_fold(fold_no: int) -> DataFrame:
        return (
            pipeline.fit(rows.filter(fold != fold_no))
            .transform(rows.filter(fold == fold_no))
            .select(*columns)
        )

    return union_tagged(
        map_concurrently(rows.sparkSession, predict_fold, range(n_folds)), "fold_no"
    )


def _finite_or_null(loss: Column) -> Column:
    return finite_or_default(loss.cast("double"))
