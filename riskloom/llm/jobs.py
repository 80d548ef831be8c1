"""Jobs that run each operator on its full source table with production settings."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    crc32,
    get,
    isnull,
    length,
    lit,
    posexplode,
    sha2,
    size,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from riskloom.functions.expressions import typed_literal
from riskloom.llm.clustering import assign_clusters, fit_centroids
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.language import (
    extract_declared_language,
    fit_text_model,
    identify_languages,
)
from riskloom.llm.language_model import fit_and_score
from riskloom.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from riskloom.llm.packing import pack_pieces
from riskloom.llm.quality import (
    BASE_COUNTS,
    apply_quality_rules,
    classify_quality,
    fit_quality_classifier,
    fit_quality_rules,
)
from riskloom.llm.secret_examples import generate_synthetic_findings
from riskloom.llm.secrets import fit_secret_forest, scan_secrets
from riskloom.llm.sentence_spans import remove_repeated_spans
from riskloom.llm.sharding import assign_shards, write_shards
from riskloom.llm.tokens import tokenize_into_pieces
from riskloom.llm.vectors import to_fixed_point, is_finite
from riskloom.llm.whitening import (
    filter_valid_vectors,
    fit_whitening,
    identity_error,
    whiten,
)
from riskloom.llm.wrappers import extract_main_text, parse_page_outline
from riskloom.runtime.blocks import summarise
from riskloom.runtime.workspace import new_checkpoint_path, spread
from riskloom.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences; return their positions and token id CRCs."""
    pieces = tokenize_into_pieces(read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and its base-rule and monotonic-tree filter results."""
    labels = read_table(spark, data_dir, "labels")
    docs = read_documents(spark, data_dir)
    scored = apply_quality_rules(docs, fit_quality_rules(docs, labels))
    return scored.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "score")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's boilerplate template."""
    extracted = extract_main_text(spread(read_table(spark, data_dir, "pages")))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact credentials from each document and report their locations."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    scanned = scan_secrets(read_table(spark, data_dir, "documents"), forest)
    n_secrets = size("secrets").alias("n_secrets")
    return scanned.select("doc_id", "n_candidates", n_secrets, "secrets", "text")


def document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write document shards to a new directory and return a manifest of the rows read back."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"))
    written = write_shards(sharded, out_dir or new_checkpoint_path(spark))
    checksum = crc32(col("text").cast("binary")).alias("text_crc32")
    return written.select("doc_id", "shard", "n_bytes", checksum)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out 25% of labels for testing."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    docs = read_documents(spark, data_dir)
    scored = classify_quality(docs, fit_quality_classifier(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document, keyed by ``page_id`` or ``doc_id``.

    The text model is trained on documents with a language label. A tenth of them and all pages are
    ``held_out`` so that its accuracy can be measured. Documents have no declared language, and
    their source is used as the host.
    """
    held_out = isnull("doc_id") | (crc32(col("doc_id").cast("string")) % 10 == 0)
    docs = read_documents(spark, data_dir)
    pages = spread(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        extract_declared_language("html").alias("declared"),
        array_join(parse_page_outline("html")["blocks"]["text"], "\n").alias("text"),
    )
    doc_texts = docs.select("doc_id", col("source").alias("url"), "text")
    corpus = pages.unionByName(doc_texts, allowMissingColumns=True)
    model = fit_text_model(docs.filter(~held_out))
    predictions = identify_languages(corpus, model, keys=["page_id", "doc_id"])
    return predictions.withColumn("held_out", held_out)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus and report what was removed from each document."""
    deduplicated = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("has_repeats", col("n_removed_sentences") > 0)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, number of matched items and match locations."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "hits",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the ones to keep."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings (k=8, 10 iterations, 1/1024 precision); return assignments and inertias.

    Vectors that do not have exactly 64 finite components are dropped.
    """
    finite_embeddings = read_embeddings(spark, data_dir).filter(is_finite("embedding"))
    vectors = finite_embeddings.filter("size(embedding) = 64").selectExpr(
        "vec_id", "embedding as vector"
    )
    init_order = sha2(concat(lit("3:"), col("vec_id").cast("string")), 256)
    centroids = fit_centroids(
        vectors, k=8, rounds=10, start_order=init_order, scale=1024
    )
    serialized_centroids = [
        ",".join(map(str, row)) for row in centroids.components.tolist()
    ]
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in serialized_centroids
    ]
    return assign_clusters(vectors, centroids).select(
        "vec_id",
        "cluster",
        "distance",
        get(typed_literal(centroids.inertias, "array<long>"), "cluster").alias(
            "cluster_inertia"
        ),
        lit(str(sum(centroids.inertias))).try_cast("long").alias("inertia"),
        get(typed_literal(digests, "array<string>"), "cluster").alias(
            "centroid_sha256"
        ),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per embedding and whitened component (the first 32), with fit statistics.

    Values are fixed-point, in steps of 1/64 from an origin of one million. ``deviation`` is a
    vector's exact squared distance from the mean times ``n`` squared, or null on 64-bit overflow.
    """
    embeddings = filter_valid_vectors(read_embeddings(spark, data_dir))
    vectors = embeddings.select(
        "vec_id", to_fixed_point("embedding", 64, 1_000_000).alias("x")
    )
    model = fit_whitening(vectors, components=32, column="x")
    whitened = whiten(vectors, model, "x")
    sums = summarise(
        vectors.select("x"), lambda block: block["x"].sum(axis=0).tolist(), empty=[]
    )
    n = lit(model.count).cast("long")
    scaled_diffs = zip_with(
        "x",
        typed_literal(sums, "array<long>"),
        lambda x, s: try_subtract(try_multiply(n, x), s),
    )
    deviation = aggregate(
        scaled_diffs, n * 0, lambda acc, d: try_add(acc, try_multiply(d, d))
    )
    exploded = whitened.withColumn("deviation", deviation).select(
        "vec_id", "deviation", posexplode("whitened")
    )
    return exploded.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(typed_literal(model.explained.tolist(), "array<double>"), "pos").alias(
            "explained"
        ),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability under a trigram model trained on 90% of documents."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    model, scores = fit_and_score(read_documents(spark, data_dir), trains=~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
