"""Pipelines that use precomputed neural network outputs as embeddings or logits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import is_finite_nonzero_vector, is_finite_vector
from fitloom.models.logistic import fit_logistic
from fitloom.operators.metrics import accuracy, cross_entropy
from fitloom.operators.sampling import sample_labels
from fitloom.operators.text.sequences import PAD_ID
from fitloom.operators.vectors.neighbours import cosine_top_k
from fitloom.sources.delimited import write_delimited
from fitloom.sources.tables import load_table, repartition_small_scan
from fitloom.storage import materialize, new_scratch_path

EMBEDDING_WIDTH = 64
HOLDOUT_INTERVAL = 5


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find each vector's exact ``k`` nearest neighbours by cosine similarity, including the vector itself."""
    valid_embeddings = load_table(spark, data_dir, "embeddings").filter(
        is_finite_nonzero_vector("embedding", EMBEDDING_WIDTH)
    )
    vectors = valid_embeddings.select("vec_id", "embedding").toDF("id", "vector")
    return cosine_top_k(vectors, vectors, k).toDF(
        "vec_id", "place", "neighbour_id", "cosine"
    )


def embedding_linear_head(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear classifier on the precomputed embeddings (transfer learning) and predict a label for each vector.

    Every fifth ID is held out. Training and holdout accuracy are written as CSV.
    """
    vectors = load_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding", EMBEDDING_WIDTH)
    )
    vectors = vectors.withColumn(
        "is_train",
        F.col("label").isNotNull() & (F.col("vec_id") % HOLDOUT_INTERVAL != 0),
    )
    model = fit_logistic(
        vectors.filter("is_train"),
        "embedding",
        "label",
        EMBEDDING_WIDTH,
        tolerance=1e-7,
    )
    scored = materialize(
        vectors.withColumn("chances", model.probabilities("embedding")).select(
            "vec_id",
            "is_train",
            "label",
            model.classes.likeliest("chances").alias("predicted"),
            F.array_max("chances").alias("probability"),
        )
    )
    report = scored.groupBy("is_train").agg(
        accuracy("label", "predicted").alias("accuracy")
    )
    write_delimited(report, output_dir or new_scratch_path(spark, "linear-head"))
    return scored.drop("label")


def cross_entropy_losses(
    spark: SparkSession, data_dir: str, ignore_label: int = PAD_ID
) -> DataFrame:
    """Compute accuracy, cross-entropy, perplexity and focal loss from the logits, ignoring the padding label."""
    return cross_entropy(
        load_table(spark, data_dir, "embeddings"), "embedding", "label", ignore_label
    )


def temperature_sampling(
    spark: SparkSession,
    data_dir: str,
    temperatures: tuple[float, ...] = (0.1, 0.2, 0.5, 1.0, 2.0),
    seed: int = 0,
) -> DataFrame:
    """Return the top class, its probability and a sampled class for each row of logits at each temperature."""
    exploded_temperatures = F.posexplode(
        F.lit([float(value) for value in temperatures])
    ).alias("position", "temperature")
    valid_logits = repartition_small_scan(
        load_table(spark, data_dir, "embeddings").filter(is_finite_vector("embedding")),
        "vec_id",
    )
    sampling_inputs = valid_logits.select("*", exploded_temperatures).withColumn(
        "setting_no", F.col("position") + 1
    )
    return sample_labels(
        sampling_inputs,
        ["vec_id", "setting_no", "temperature"],
        "embedding",
        F.col("temperature"),
        seed,
    )
