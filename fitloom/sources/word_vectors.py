"""Read and write the word2vec text format: a header with word count and dimension, then one word vector per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.sources.text_files import bundle_rows

# The format has no quoting, so field and line delimiters are percent-encoded.
_ESCAPES = (("%", "%25"), (" ", "%20"), ("\n", "%0A"), ("\r", "%0D"))


def write_word_vectors(
    df: DataFrame,
    word_col: str,
    vector_col: str,
    path: str,
    dim: int,
    words_per_file: int = 10_000,
) -> None:
    """Write word vectors as gzipped files, each with its own header. Gzip is not splittable, so files are kept small."""
    word = F.col(word_col)
    for char, escaped in _ESCAPES:
        word = F.replace(word, F.lit(char), F.lit(escaped))
    vector_text = F.array_join(F.col(vector_col).cast("array<string>"), " ", "NaN")
    chunks_df = bundle_rows(
        df,
        F.concat(word, F.lit(" "), F.coalesce(vector_text, F.lit(""))),
        [words_per_file],
    )
    files_df = chunks_df.select(
        F.concat_ws("\n", F.format_string(f"%d {dim}", F.array_size("items")), "items")
    )
    files_df.write.option("maxRecordsPerFile", 1).text(path, compression="gzip")


def read_word_vectors(
    spark: SparkSession, path: str, dim: int
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows (``word``, ``vector``) and malformed rows (``line``) without exactly ``dim`` numbers."""
    lines_df = (
        spark.read.text(path)
        .toDF("line")
        .filter(~F.col("line").rlike(f"^[0-9]+ {dim} *$"))
    )
    fields = F.split(F.rtrim("line"), " ")
    word = fields[0]
    for char, escaped in reversed(_ESCAPES):
        word = F.replace(word, F.lit(escaped), F.lit(char))
    vector = F.slice(fields, 2, dim + 1).try_cast("array<float>")
    parsed_df = lines_df.select(
        "line", word.alias("word"), F.explode(F.array(vector)).alias("vector")
    )
    is_valid = (F.array_size("vector") == dim) & ~F.exists("vector", F.isnull)
    return parsed_df.filter(is_valid).drop("line"), parsed_df.filter(~is_valid).select(
        "line"
    )
