"""Predefined corpus jobs with production settings. Each takes a SparkSession and a directory of Parquet tables.

The tables are ``documents(doc_id, text, lang, source)``, ``labels(doc_id, quality)``, ``embeddings(vec_id, embedding)``
and ``pages(page_id, url)``. Tokenizer files are read from ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, when

from veilframe.jobs.inputs import read_table, read_text_table
from veilframe.llm.attention import Network
from veilframe.llm.embedding_duplicates import find_embedding_duplicates
from veilframe.llm.fingerprints import as_hex
from veilframe.llm.language_id import (
    LanguageModel,
    predict_language,
    train_language_model,
)
from veilframe.llm.mixing import OTHERS, Mixture, Share
from veilframe.llm.near_duplicates import find_near_duplicate_groups
from veilframe.llm.packing import SequenceLimits, pack_examples
from veilframe.llm.quality import MIN_SCORE, assess_quality, train_quality_model
from veilframe.llm.sharding import assign_shards, shard_of
from veilframe.llm.token_counts import TokenCountCache
from veilframe.llm.tokenizer import Tokenizer, token_count
from veilframe.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules, rules_to_df
from veilframe.plans.workspace import make_unique_path, materialize

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SEQUENCE_LIMITS = SequenceLimits(tokens=1024, segments=64, loss_tokens=1024)
MAX_PADDING = 8

# Site-level rules, which take precedence over the general patterns.
SITE_RULES = (
    UrlRule("com/", ALLOW, priority=1),
    UrlRule("example.com/en/", BLOCK, priority=1),
    UrlRule("www.example.com/en/", ALLOW, priority=1),
    UrlRule("net/es/", BLOCK, priority=1),
    UrlRule("net/fr/", BLOCK, priority=1),
)
# Hosts that advertise spam, gambling, pills or adult content, and paths with no natural-language content.
BLOCKED_URL_PATTERNS = (
    "spam-*",
    "casino-*",
    "adult-*",
    "ads-*",
    "*-bets.*",
    "*-pills.*",
    "*/wp-admin/",
    "*/wp-login.php",
    "*/*.exe$",
)

# Sources by domain. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "web": [f"src{i}" for i in range(10)],
    "books": [f"src{i}" for i in range(10, 15)],
    "science": [f"src{i}" for i in range(15, 20)],
}
DOMAIN_WEIGHTS = {"web": 50, "books": 30, "science": 20}
LANGUAGE_WEIGHTS = {"en": 50, "de": 17, "fr": 17, "es": 15, OTHERS: 1}


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a third of the documents held out from training."""
    documents = read_text_table(spark, data_dir, "documents")
    prediction = predict_language(
        col("text"), train_corpus_language_model(documents)
    ).alias("found")
    return documents.select(
        "doc_id", _is_language_holdout().alias("held_out"), prediction
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.language AS lang_pred",
        "found.score",
        "found.bits_per_byte",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a fifth of the labels held out from training."""
    documents = read_text_table(spark, data_dir, "documents")
    model = train_corpus_quality_model(documents, read_table(spark, data_dir, "labels"))
    prediction = assess_quality(col("text"), model).alias("found")
    return documents.select(
        "doc_id", _is_quality_holdout().alias("held_out"), prediction
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        f"CAST(found.score >= {MIN_SCORE}D AS INT) AS predicted",
        "size(found.attention) AS n_passages",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ID in its near-duplicate group."""
    documents = read_text_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        documents, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", as_hex(col("fingerprint")))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after resharding to ``shards + 1``."""
    text = coalesce("text", lit(""))
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(manifest, shards).withColumn(
        "grown_shard", shard_of(col("doc_id"), shards + 1)
    )


def mix_sources(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Resample the corpus to the target weights, using its total token count as the budget.

    Returns one row for each time a document is sampled.
    """
    num_tokens = token_count(
        spark, col("text"), Tokenizer.load(TRAINING_TOKENIZER, tokenizer_dir)
    )
    documents = read_text_table(spark, data_dir, "documents")
    counts_df = documents.select(
        "doc_id",
        _domain().alias("domain"),
        "lang",
        "source",
        num_tokens.alias("n_tokens"),
    )
    counts_df = materialize(counts_df, "counted-documents")
    mixture = corpus_mixture(max_epochs=2)
    return mixture.draw(counts_df, mixture.plan(counts_df, col("n_tokens")))


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors connected by a cosine similarity of at least 0.9, and mark each group's minimum ID as kept."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    cache: str | None = None,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's tokens using the cache directory ``cache``, which defaults to a new, empty one."""
    tokenizer = Tokenizer.load(COUNTING_TOKENIZER, tokenizer_dir)
    count_cache = TokenCountCache(
        spark, cache or make_unique_path(spark, "token-counts"), tokenizer
    )
    counts_df = count_cache.count(read_text_table(spark, data_dir, "documents"))
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each page as allowed or blocked.

    ``pattern`` is the rule that determined the verdict. ``rule`` is the same for site rules, and null otherwise.
    """
    rules = rules_to_df(
        spark,
        [*SITE_RULES, *(UrlRule(pattern, BLOCK) for pattern in BLOCKED_URL_PATTERNS)],
    )
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    site_rule = when(
        col("rule").isin([rule.pattern for rule in SITE_RULES]), col("rule")
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        col("rule").alias("pattern"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences, and return each segment's position and a checksum of its token IDs."""
    return pack_for_pretraining(
        read_text_table(spark, data_dir, "documents"), tokenizer_dir
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "example_tokens AS doc_tokens",
        "sequence_id",
        "`offset`",
        "loss_tokens",
    )


def train_corpus_language_model(documents: DataFrame) -> LanguageModel:
    """Train the language identification model, excluding holdout documents."""
    return train_language_model(documents.filter(~_is_language_holdout()))


def train_corpus_quality_model(documents: DataFrame, labels: DataFrame) -> Network:
    """Train the quality model, excluding holdout labels."""
    return train_quality_model(documents, labels.filter(~_is_quality_holdout()))


def corpus_mixture(max_epochs: int) -> Mixture:
    """Build a mixture weighted by domain and then language, with equal weights for the sources within each."""
    tree = {}
    for domain, sources in DOMAIN_SOURCES.items():
        source_shares = dict.fromkeys([*sources, OTHERS], Share(1))
        language_shares = {
            language: Share(weight, source_shares)
            for language, weight in LANGUAGE_WEIGHTS.items()
        }
        tree[domain] = Share(DOMAIN_WEIGHTS[domain], language_shares)
    return Mixture(tree, [_domain(), "lang", "source"], max_epochs=max_epochs)


def pack_for_pretraining(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and pack them into pretraining sequences.

    All tokens contribute to the loss, and a document may be split to fill a sequence.
    """
    tokenizer = Tokenizer.load(TRAINING_TOKENIZER, tokenizer_dir)
    return pack_examples(documents, tokenizer, SEQUENCE_LIMITS, max_padding=MAX_PADDING)


def _domain() -> Column:
    cases = [
        when(col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return coalesce(*cases, lit("web"))


def _is_language_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _is_quality_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
