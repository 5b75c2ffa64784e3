"""Queries that apply the operators to the tables in a data directory, each stored as <name>.parquet.

Input tables: documents (doc_id, text, lang, source, n_chars); labels (doc_id, quality); benchmark (item_id, text);
pages (page_id, url, html); embeddings (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from obslake.llm import bpe
from obslake.llm.boilerplate import remove_boilerplate
from obslake.llm.columns import configure_arrow_batch_size
from obslake.llm.contamination import flag_contaminated
from obslake.llm.html_text import extract_text
from obslake.llm.language import fit_language_model, identify_languages
from obslake.llm.matching import likely_among
from obslake.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from obslake.llm.neighbours import nearest_neighbours
from obslake.llm.passages import remove_passages
from obslake.llm.quality import fit_quality_model, score_quality
from obslake.sources.datasets import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Configure the Arrow batch size for long texts and read the given columns of a table (all by default)."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name)).select(*columns or "*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents and flagging the rest as held out."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its layout."""
    pages = extract_text(read(spark, data_dir, "pages", "page_id", "url", "html"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report their source documents."""
    docs = remove_passages(read(spark, data_dir, "documents", "doc_id", "text"))
    has_repeats = (col("removed_words") > 0).alias("has_repeats")
    source_doc_ids = sort_array(array_distinct("passages.source_id")).alias(
        "source_doc_ids"
    )
    return docs.select(
        "doc_id", has_repeats, "removed_words", source_doc_ids, "passages", "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with a word-bigram Jaccard similarity of 0.8 or more."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return group_near_duplicates(
        docs, resemblance=SimilarityConfig(shingle_words=2, min_percent=80)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of three quarters and flagging the rest as held out."""
    is_held_out = _assign_fold(4) == 2
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    train_labels = read(spark, data_dir, "labels", "doc_id", "quality").where(
        ~is_held_out
    )
    train_ids = train_labels.select(col("doc_id").cast("bigint"))
    model = fit_quality_model(
        likely_among(docs, col("doc_id").cast("bigint"), train_ids).join(
            train_labels, "doc_id"
        )
    )
    scored = score_quality(docs, model, threshold=0.7)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding self-matches."""
    embeddings = read(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), count=20)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    docs = bpe.encode_and_decode(
        read(spark, data_dir, "documents", "doc_id", "text"), vocabulary
    )
    return docs.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains and its maximum containment score."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    flagged = flag_contaminated(
        docs, read(spark, data_dir, "benchmark", "item_id", "text")
    )
    containment = coalesce(array_max("leaks.containment"), lit(0.0)).alias(
        "containment"
    )
    return flagged.select(
        "doc_id", "contaminated", size("leaks").alias("n_items"), containment, "leaks"
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more distinct sources from each document."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "source")
    return remove_boilerplate(docs).select("doc_id", "removed_lines", "text")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


DOCUMENTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))
), judged AS (
    SELECT *, content != '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS is_removed FROM lines
), cleaned AS (
    SELECT doc_id, count(*) FILTER (is_removed) AS removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_removed), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, coalesce(removed_lines, 0)::INTEGER AS removed_lines, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, CASE WHEN len(words) < 2 THEN words
                        ELSE list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
                        END AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    WHERE 100 * least(a.size, b.size) >= 80 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
