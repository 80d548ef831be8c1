"""Detect and redact credentials, using a random forest to filter out false positives.

Scanning uses only Spark SQL expressions. The forest is trained with Spark ML and its nodes are
embedded as an array literal, so a scan is a single pass over the texts with no shuffle.
"""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    greatest,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from riskloom.functions.expressions import typed_literal, let, prefix_scan
from riskloom.llm.frames import with_outputs
from riskloom.runtime.workspace import materialize, new_checkpoint_path

# Known provider key prefixes.
KEY_PREFIX_PATTERN = (
    r"(?:(?:AKIA|ASIA)(?=[A-Z0-9]{16}\b)|AIza|gh[oprsu]_|github_pat_|glpat-|npm_|sk-|[rs]k_live_"
    r"|xox[abprs]-|eyJ|-----BEGIN )"
)
# Keywords that indicate a secret, keywords that indicate a benign value, and words commonly found
# in identifiers and placeholders.
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "key",
    "credential",
)
SECRET_WORDS = (*SECRET_NAMES, "auth", "bearer", "login", "private", "access")
BENIGN_WORDS = (
    "commit",
    "sha",
    "md5",
    "hash",
    "checksum",
    "digest",
    "integrity",
    "uuid",
    "id",
    "etag",
    "revision",
    "build",
    "version",
    "order",
    "invoice",
    "example",
    "sample",
    "dummy",
    "public",
    "base64",
    "primary",
    "foreign",
    "sort",
    "partition",
    "cache",
)
DICTIONARY = (
    "access account admin api application base builder cache change client code config connection "
    "content controller data default demo dummy enter environment error event example factory fake "
    "field file get handler header here insert item key length list load local manager message "
    "model name none null number object pass placeholder provider put read redacted replace "
    "request required response result sample secret server service session set string table test "
    "text the this time todo token true false type update user value view with word xxx your"
).split()

# A candidate is a private key block, a value assigned to a secret-like name, a URL password, or a
# long token that is not a plain word or number. ``VALUE_PREFIX_PATTERN`` matches the part of a
# candidate match that precedes the value.
URL_USER_PATTERN = r"://[^\s/:@]{1,64}:"
ASSIGNMENT_PATTERN = r"""[:=]>?[ \t]*+["']?"""
VALUE_PREFIX_PATTERN = f"(?:{URL_USER_PATTERN}|{ASSIGNMENT_PATTERN})"
URL_PASSWORD_PATTERN = URL_USER_PATTERN + r"[^\s/@]{4,}+(?=@)"
SECRET_NAME_LOOKBEHIND = rf"""(?<=(?i:{"|".join(SECRET_NAMES)})s?["']?[ \t]{{0,3}})"""
ASSIGNED_SECRET_PATTERN = (
    SECRET_NAME_LOOKBEHIND + ASSIGNMENT_PATTERN + r"""[^\s"',;]{6,}(?<![.)])"""
)
PEM_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY-----"
PEM_BLOCK_PATTERN = (
    f"-----BEGIN {PEM_LABEL_PATTERN}(?:[^-]++|-(?!----))*+-----END {PEM_LABEL_PATTERN}"
)
JWT_PATTERN = r"eyJ[\w-]++(?:\.[\w-]++){2}"
MIXED_CHARS_PATTERN = r"[\w+/-]*?(?:[a-z][A-Z]|[A-Za-z]\d|\d[A-Za-z])"
TOKEN_PATTERN = (
    f"(?={KEY_PREFIX_PATTERN}|{MIXED_CHARS_PATTERN})"
    + r"""[\w+/-]++(?:={1,2}+(?![\w"']))?"""
)
CANDIDATE_PATTERN = (
    f"(?=[:=])(?:{URL_PASSWORD_PATTERN}|{ASSIGNED_SECRET_PATTERN})"
    rf"|(?<![\w+/-])(?:{PEM_BLOCK_PATTERN}|(?=[\w+/-]{{16}})(?:{JWT_PATTERN}|{TOKEN_PATTERN}))"
)

# Values that are references to a secret stored elsewhere, or placeholders for one.
CODE_REFERENCE_PATTERN = (
    r"^(?:[$%]?[{(<]|\$[A-Z_]+$|[A-Za-z_]+(?:\.[A-Za-z_]+)+$|[A-Za-z_.]{4,}[(\[])"
)
PLACEHOLDER_PATTERN = r"(?i:your|here$|x{4}|\*{4}|0{12}|example|placeholder|changeme|^(?:string|required)$)"

FEATURE_NAMES = (
    "length",
    "transitions",
    "digits",
    "capitals",
    "symbols",
    "hexadecimal",
    "variety",
    "dictionary_coverage",
    "key_prefix",
    "assigned",
    "secret_name",
    "secret_words",
    "harmless_name",
    "harmless_words",
    "sample_path",
    "settings_path",
    "word_runs",
    "stand_in",
    "common_noun",
)

CONTEXT_CHARS = 40
REDACTED = "[REDACTED]"

NODES_SCHEMA = (
    "array<struct<feature: int, threshold: double, low: int, high: int, vote: double>>"
)


@dataclass
class SecretForest:
    """A random forest flattened into ``nodes``, with each tree's root index in ``roots``.

    A node routes a candidate to ``low`` if its ``feature`` is at most ``threshold``, otherwise to
    ``high``. A leaf points to itself and stores its prediction in ``vote``.
    """

    nodes: list[dict]
    roots: list[int]
    depth: int
    dictionary: list[str]

    def score(self, features: Column) -> Column:
        """Return the fraction of trees that classify the candidate as a secret."""
        nodes = typed_literal(self.nodes, NODES_SCHEMA)

        def descend(node_idx: Column, _level: Column) -> Column:
            is_low = (
                features[nodes[node_idx]["feature"]] <= nodes[node_idx]["threshold"]
            )
            return when(is_low, nodes[node_idx]["low"]).otherwise(
                nodes[node_idx]["high"]
            )

        def add_vote(votes: Column, root: Column) -> Column:
            leaf = aggregate(array_repeat(lit(0), self.depth), root, descend)
            return votes + nodes[leaf]["vote"]

        return aggregate(lit(self.roots), lit(0.0), add_vote) / len(self.roots)


def extract_candidate_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build the feature array for a candidate and its context, in ``FEATURE_NAMES`` order."""
    length = greatest(F.length(value), lit(1))
    before = lower(concat_ws("", before))
    path = lower(concat_ws("", path))
    context = concat_ws(" ", before, lower(after))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def any_of(words: Sequence[str]) -> str:
        return f"(?:{'|'.join(map(re.escape, sorted(words, key=len, reverse=True)))})"

    benign_pattern = rf"(?<![a-z]){any_of(BENIGN_WORDS)}(?![a-z])"
    features = {
        "length": length,
        "transitions": regexp_count(value, lit(r"[a-z]+|[A-Z]+|\d+|[^A-Za-z\d]+"))
        / length,
        "digits": match_ratio(r"\d"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio(r"[^A-Za-z\d]"),
        "hexadecimal": match_ratio(r"[a-f\d]"),
        "variety": size(array_distinct(split(value, ""))) / least(length, lit(32)),
        "dictionary_coverage": match_ratio(f"(?i){any_of(dictionary)}"),
        "key_prefix": value.rlike(f"^{KEY_PREFIX_PATTERN}"),
        "assigned": before.rlike(f"{VALUE_PREFIX_PATTERN}$"),
        "secret_name": before.rlike(
            rf"(?:{any_of(SECRET_WORDS)}s?\W{{0,6}}|://[^\s/:@]+:)$"
        ),
        "secret_words": regexp_count(context, lit(any_of(SECRET_WORDS))),
        "harmless_name": before.rlike(rf"{benign_pattern}(?:[ _-]key)?[\W\d]{{0,8}}$"),
        "harmless_words": regexp_count(context, lit(benign_pattern)),
        "sample_path": path.rlike(r"test|example|sample|fixture|\bdocs?\b|lock|\.md$"),
        "settings_path": path.rlike(
            r"\.env|config|settings|credential|secret|\.pem$|\.ya?ml$"
        ),
        "word_runs": match_ratio("[A-Z]?[a-z]{3,}"),
        "stand_in": value.rlike(f"{CODE_REFERENCE_PATTERN}|{PLACEHOLDER_PATTERN}"),
        "common_noun": before.rlike("[a-z] (?:secret|key|token)s?: $"),
    }
    return array(*[features[name].cast("double") for name in FEATURE_NAMES])


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    n_trees: int = 15,
    max_depth: int = 8,
    max_rows: int = 50_000,
) -> SecretForest:
    """Fit a forest on at most ``max_rows`` labelled findings, sampled by content hash.

    ``findings`` needs ``value``, its ``before`` and ``after`` context, ``path`` and ``is_secret``.
    Rows with a null value or label are dropped. If none remain, the returned model classifies
    every candidate as a secret.
    """
    input_cols = [col(name) for name in ("value", "before", "after", "path")]
    labelled_df = findings.dropna(subset=["value", "is_secret"])
    sample_df = labelled_df.orderBy(xxhash64(*input_cols), "is_secret").limit(max_rows)
    train_df = sample_df.select(
        array_to_vector(extract_candidate_features(*input_cols, dictionary)).alias(
            "features"
        ),
        col("is_secret").cast("double").alias("label"),
    ).withMetadata("label", {"ml_attr": {"type": "nominal", "num_vals": 2}})
    train_df = materialize(train_df)
    if train_df.isEmpty():
        return SecretForest([{"vote": 1.0}], [0], 0, list(dictionary))
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=2,
        seed=0,
    )
    nodes, roots = _extract_forest_nodes(
        train_df.sparkSession, classifier.fit(train_df)
    )
    return SecretForest(nodes, roots, max_depth, list(dictionary))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace secrets in ``text`` with ``[REDACTED]``, and add ``n_candidates`` and ``secrets``.

    A secret is a candidate whose score exceeds ``threshold``. Each entry of ``secrets`` has its
    ``score`` and zero-based ``start`` and exclusive ``end`` code point offsets into the original
    text. The secret value itself is never returned. ``path`` is the column with the source path.

    Returns one row per input row, including duplicates and rows without an id. Null and empty texts
    are unchanged and have no candidates, long texts are not truncated, and a null path is treated
    as empty. Output columns overwrite input columns of the same name; others pass through. Empty
    input returns an empty DataFrame.
    """
    text, path = col("text"), col(path) if isinstance(path, str) else path

    def score_candidate(match: Column, gap_before: Column, gap_after: Column) -> Column:
        prefix = regexp_extract(match, f"^{VALUE_PREFIX_PATTERN}", 0)
        value = substr(match, F.length(prefix) + 1)
        before = right(concat(gap_before, prefix), lit(CONTEXT_CHARS))
        after = left(gap_after, lit(CONTEXT_CHARS // 2))
        features = extract_candidate_features(
            value, before, after, path, forest.dictionary
        )
        score = when(value == REDACTED, 0.0).otherwise(let(features, forest.score))
        return struct(prefix.alias("lead"), value.alias("value"), score.alias("score"))

    def redact(candidates: Column, gaps: Column) -> Column:
        def render_segment(candidate: Column, i: Column) -> Column:
            output_value = when(candidate["score"] > threshold, REDACTED).otherwise(
                candidate["value"]
            )
            return concat(gaps[i], candidate["lead"], output_value)

        def build_finding(candidate: Column, end: Column) -> Column:
            start = end - F.length(candidate["value"])
            return struct(
                start.alias("start"),
                end.alias("end"),
                candidate["score"].alias("score"),
            )

        def segment_length(candidate: Column, i: Column) -> Column:
            return F.length(
                concat(gaps[i], candidate["lead"], candidate["value"])
            ).cast("long")

        findings = zip_with(
            candidates,
            prefix_scan(transform(candidates, segment_length), operator.add),
            build_finding,
        )
        return struct(
            concat_ws(
                "", transform(candidates, render_segment), element_at(gaps, -1)
            ).alias("text"),
            size(candidates).alias("n_candidates"),
            F.filter(findings, lambda finding: finding["score"] > threshold).alias(
                "secrets"
            ),
        )

    def process_matches(matches: Column) -> Column:
        def score_and_redact(gaps: Column) -> Column:
            scored = transform(
                matches, lambda match, i: score_candidate(match, gaps[i], gaps[i + 1])
            )
            return let(scored, lambda candidates: redact(candidates, gaps))

        return when(
            size(matches) > 0, let(split(text, CANDIDATE_PATTERN), score_and_redact)
        )

    def build_outputs(result: Column) -> dict[str, Column]:
        return {
            "text": coalesce(result["text"], text),
            "n_candidates": zeroifnull(result["n_candidates"]),
            "secrets": coalesce(result["secrets"], array()),
        }

    return with_outputs(
        docs,
        let(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), process_matches),
        build_outputs,
    )


def _extract_forest_nodes(
    spark: SparkSession, model: RandomForestClassificationModel
) -> tuple[list, list]:
    """Save the fitted model and read its nodes and root indices from Spark ML's Parquet output."""
    model.save(model_path := new_checkpoint_path(spark))
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    index_by_id = {(node.treeID, node.id): idx for idx, node in enumerate(node_rows)}
    nodes = []
    for idx, node in enumerate(node_rows):
        low, high = (
            index_by_id.get((node.treeID, n), idx)
            for n in (node.leftChild, node.rightChild)
        )
        nodes.append({"low": low, "high": high, "vote": node.prediction})
        if low != idx:
            (threshold,) = node.split.leftCategoriesOrThreshold
            nodes[-1].update(feature=node.split.featureIndex, threshold=threshold)
    return nodes, [index_by_id[tree_id, 0] for tree_id in range(model.getNumTrees)]
