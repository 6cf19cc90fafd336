"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the corpus tables.
All stages except the last return a subset of their input rows unchanged. Both classifiers are trained on the corpus in
that directory, so a stage can also be applied to a new, unlabelled batch.

Every stage processes texts of any length without truncation and returns an empty result for empty input. Null ids are
treated like any other id. Extra columns, regardless of name, pass through all stages except the last. Duplicate rows
are kept or dropped together, except during near-duplicate removal, and each copy is packed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from veilframe.jobs.inputs import read_table, read_text_table
from veilframe.llm import jobs
from veilframe.llm.language_id import filter_by_language
from veilframe.llm.near_duplicates import drop_near_duplicates
from veilframe.llm.quality import filter_by_quality
from veilframe.llm.tokenizer import Tokenizer, token_count
from veilframe.plans.shaping import repartition_small_input
from veilframe.plans.workspace import materialize

MIXED_LANGUAGE_THRESHOLD = 0.8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3. Null text is scored as an empty string."""
    model = jobs.train_corpus_quality_model(
        read_text_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(repartition_small_input(docs), model)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently identified as a corpus language."""
    return filter_by_language(
        repartition_small_input(docs),
        jobs.train_corpus_language_model(read_text_table(spark, sf_dir, "documents")),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping one row with the lowest id per group."""
    return drop_near_duplicates(
        repartition_small_input(docs),
        shingle_words=jobs.SHINGLE_WORDS,
        max_distance=jobs.MAX_BIT_DISTANCE,
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to 80% of the tokens, matching the target weights as closely as possible.

    Null and unknown languages and sources have their own leaves in the mixture tree.
    """
    docs = repartition_small_input(docs)
    mixture = jobs.corpus_mixture(max_epochs=1)
    num_tokens = token_count(
        spark, col("text"), Tokenizer.load(jobs.TRAINING_TOKENIZER)
    )
    plan = mixture.plan(docs, num_tokens, corpus_share=MIXED_LANGUAGE_THRESHOLD)
    return docs.filter(mixture.times_drawn(plan) > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning pieces of token ids with their positions in the packed sequences.

    Empty or null text produces a single end-of-text token.
    """
    return jobs.pack_for_pretraining(repartition_small_input(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("mix_sources", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
