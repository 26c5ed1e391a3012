"""Schemas and loaders for the Parquet tables read by the jobs in :mod:`fitloom.plans`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "bot_updates": """update_id bigint, sent_at timestamp, user_id bigint, handler_name string,
        message_text string, true_label string, model_label string""",
    "car_photos": """photo_id bigint, file_name string, width int, height int,
        nums array<struct<box array<array<int>>, text string>>,
        detections array<struct<x_min int, y_min int, x_max int, y_max int, score double,
            box_frames array<array<float>>, quad_frames array<array<float>>>>""",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "dialogues": "dialogue_id bigint, movie_id bigint, data_split string, dialogue string, genres string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "encoded_files": "file_path string, case_id bigint, content binary",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "image_files": """file_path string, case_id bigint, kind string, nx int, ny int, nz int,
        spacing array<double>, voxels array<float>""",
    "labels": "doc_id bigint, quality int, toxic int",
    "lexicon": """word string, lang string, word_vector array<float>, is_stop boolean, lemma string,
        valence double, translations array<string>, dict_split string""",
    "lineitem": "l_orderkey bigint, l_extendedprice double, l_returnflag string, l_shipdate timestamp_ntz",
    "listing_calendar": "listing_id bigint, calendar_date date, available string",
    "listing_reviews": """review_id bigint, listing_id bigint, review_date date, reviewer_id bigint,
        comment_text string""",
    "listings": """listing_id bigint, data_split string, listing_name string, description string, host_id bigint,
        zipcode string, latitude double, longitude double, property_type string, room_type string,
        accommodates int, guests_included int, bathrooms double, bedrooms double, beds double,
        amenities string, price double""",
    "neighbourhoods": "shape_no bigint, neighbourhood string, rings array<array<struct<x double, y double>>>",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double",
    "pages": "page_id bigint, url string, html string",
    "plate_regions": """region_id bigint, photo_id bigint, detection_no int, nx int, ny int,
        pixels array<int>, mask_probs array<float>""",
    "sentence_pairs": "pair_id bigint, data_split string, src string, trg string, model_tokens array<string>",
    "tournaments": """tourn_id bigint, tourn_name string, date_start string,
        teams array<struct<team struct<id bigint, name string>, mask string,
            members array<struct<player struct<id bigint>>>>>""",
    "transitions": """episode_id bigint, step_no int, run_id bigint, env string, epoch_no int, phase string,
        state_vec array<float>, action_vec array<float>, reward double, next_state_vec array<float>,
        done boolean, old_prob double, new_prob double, critic_value double""",
}

MAX_SPLITS_TO_SPREAD = 32


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its explicit schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a small scan across all cores before expensive per-row work.

    A table with few row groups would otherwise run in equally few tasks. A table large enough to saturate
    the cluster is returned unchanged, so at most a few splits are shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df.rdd.getNumPartitions() <= min(n_cores, MAX_SPLITS_TO_SPREAD)
        and len(df.inputFiles()) < n_cores
    )
    return df.repartition(n_cores, *keys) if is_small else df
