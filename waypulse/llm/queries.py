"""Report queries that run each corpus operator on a full table in a data directory, using production parameters."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.llm.documents import read_corpus_table
from waypulse.llm.exact_dedup import find_exact_duplicates
from waypulse.llm.language_id import identify_languages, train_language_model
from waypulse.llm.mixing import MixtureConfig, build_mixing_plan
from waypulse.llm.near_dedup import find_near_duplicates
from waypulse.llm.packing import pack_documents, unpack_pieces
from waypulse.llm.passages import group_passages_by_document, find_repeated_passages
from waypulse.llm.prefix_trie import build_prefix_trie, with_end_digests
from waypulse.llm.sharding import assign_shards
from waypulse.llm.tokens import read_tokenizer
from waypulse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from waypulse.llm.url_filter import Rule, apply_url_rules
from waypulse.llm.vector_search import quantize, top_inner_products
from waypulse.llm.warc import assemble_captures, read_records, write_archives
from waypulse.llm.whitening import fit_whitening, identity_error, to_fixed_point, whiten
from waypulse.workspace import materialize, create_scratch_dir

URL_RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048
TOXICITY_THRESHOLD = 0.3
MIXTURE = MixtureConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer = read_tokenizer(TOKENIZER_FILE, tokenizer_dir)
    pieces = unpack_pieces(
        pack_documents(docs, tokenizer, EOD_TOKEN_ID, SEQUENCE_LENGTH)
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def held_out() -> Column:
    """Return a predicate selecting the 25% of documents held out to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        fit_toxicity_model(spark, data_dir),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` inner-product neighbors for ids divisible by ``query_every``, quantizing at scale 256."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of at least 50 words that exactly or approximately match an earlier document."""
    return find_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def documents_with_copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group :func:`copied_passages` by document, reporting its sources, copied words and passages as JSON."""
    return group_passages_by_document(copied_passages(spark, data_dir)).withColumn(
        "passages", F.to_json("passages")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and report each capture's payload and the page that stores it."""
    path = f"{create_scratch_dir(spark, 'warc')}/archives"
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), path, datetime.now(timezone.utc)
    )
    return assemble_captures(read_records(spark, path, payloads=False)).selectExpr(
        "bigint(get(metadata, 0).fields['page-id']) AS page_id",
        "coalesce(original.record.payload_bytes, record.payload_bytes) AS payload_bytes",
        "coalesce(original.record.payload_digest, record.payload_digest) AS payload_digest",
        "record.record_type",
        "bigint(get(original.metadata, 0).fields['page-id']) AS refers_to",
    )


def shard_slots(spark: SparkSession, data_dir: str, num_shards: int = 40) -> DataFrame:
    """Return each document's shard, slot, stored size and a checksum of its text after sharding."""
    sharded = assign_shards(read_corpus_table(spark, data_dir, "documents"), num_shards)
    return sharded.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) + 16 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def mixture_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mixture, with its source's size and target."""
    plan = build_mixing_plan(read_corpus_table(spark, data_dir, "documents"), MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% of documents that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct prefix, the words saved by sharing it, and a digest of the conversations ending there."""
    return with_end_digests(
        build_prefix_trie(read_corpus_table(spark, data_dir, "conversations"))
    ).drop("node")


def whitened_components(
    spark: SparkSession, data_dir: str, num_components: int = 8
) -> DataFrame:
    """Whiten the embeddings (fixed point, scale 1024) on the top principal components and report the identity error."""
    vectors = to_fixed_point(
        read_corpus_table(spark, data_dir, "embeddings"), scale=1024, zero_point=100_000
    )
    model = fit_whitening(vectors, num_components)
    whitened = materialize(
        whiten(vectors, model).select("vec_id", "deviation", "whitened")
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained).cast("array<double>"), F.col("axis")).alias(
            "explained"
        ),
        F.lit(identity_error(whitened, model)).alias("identity_error"),
    )
