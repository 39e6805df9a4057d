"""Five-stage pipeline that turns raw documents into a manifest of packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from latchlog.llm import language, mixing, near_duplicates, personal_data
from latchlog.llm.queries import SOURCE_WEIGHTS, build_packing_manifest
from latchlog.llm.tasks import read_corpus_table, stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or in which no language reaches a share of 0.5.

    The language model is trained on the documents' own ``lang`` labels.
    """
    nested_df = docs.select(struct("*").alias("row"), "text")
    return language.filter_by_language(
        nested_df, language.train_language_model(docs)
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers and secrets with placeholders; drop no rows."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, drop or truncate documents so that each source meets its word budget."""
    nested_df = docs.select(
        struct("*").alias("row"), "doc_id", "text", "source", "n_chars"
    )
    mixed_df = mixing.build_mixture(
        mixing.allocate_word_budgets(nested_df, SOURCE_WEIGHTS)
    )
    row = col("row").withField("text", col("text")).withField("n_chars", col("n_chars"))
    return mixed_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence and offset to every chunk of the mixture, including repeats."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
