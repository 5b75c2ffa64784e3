"""Clean a table of documents and tokenize it into a training corpus.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data folder, and processes the previous stage's output.
A stage selects only the columns of `documents`, so extra input columns cannot collide with the ones it adds. Texts
are never truncated, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, nullif, size, when

from obslake.llm import bpe
from obslake.llm.boilerplate import remove_boilerplate
from obslake.llm.columns import configure_arrow_batch_size
from obslake.llm.contamination import flag_contaminated
from obslake.llm.language import UNDETERMINED, fit_language_model, identify_languages
from obslake.llm.near_duplicates import drop_near_duplicates
from obslake.llm.queries import VOCABULARY_FILE, read
from obslake.session import session_builder
from obslake.sources.files import ManagedFolder
from obslake.sources.scratch import get_checkpoint_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the labelled documents.

    A null `lang` is filled with the prediction, if the model learned any language. Duplicate rows get the same result.
    """
    predictions = identify_languages(
        _select_output_columns(docs), fit_language_model(docs)
    )
    lang = coalesce("lang", nullif(col("lang_pred"), lit(UNDETERMINED)))
    return predictions.where(~col("rejected")).withColumn("lang", lang).select(COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and drop documents left blank as a result.

    `n_chars` is recomputed for modified texts. All other rows, including nulls and duplicates, pass through unchanged.
    """
    cleaned = remove_boilerplate(_select_output_columns(docs))
    is_changed = col("removed_lines") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return (
        cleaned.where(~is_changed | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Rows with the same id are deduplicated. Rows with no id or no words are never clustered and are kept.
    """
    return drop_near_duplicates(_select_output_columns(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains 80% or more of a benchmark item. Null and empty texts are kept."""
    flagged = flag_contaminated(
        _select_output_columns(docs),
        read(spark, sf_dir, "benchmark", "item_id", "text"),
    )
    return flagged.where(~col("contaminated")).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to its text. Null text is treated as empty."""
    encoded = bpe.encode_and_decode(
        _select_output_columns(docs), bpe.Vocabulary.load(VOCABULARY_FILE)
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    is_lossless = (col("decoded") == coalesce("text", lit(""))).alias("is_lossless")
    return encoded.select(
        "doc_id", "lang", "source", "n_chars", n_tokens, "token_ids", is_lossless
    )


def _select_output_columns(docs: DataFrame) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(COLUMNS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet under the session's checkpoint directory and deleted once the next stage
    completes. The final output is kept until the application exits.
    """
    docs = read(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ManagedFolder(spark, get_checkpoint_dir(spark), name)
        folder.remove_at_exit()
        result = stage(spark, docs, sf_dir)
        result.write.mode("append").parquet(folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    run(session_builder("corpus-pipeline").getOrCreate(), data_folder).write.parquet(
        output_folder
    )
