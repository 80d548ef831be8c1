"""Synthetic labelled findings for bootstrapping the secret classifier until real labels exist.

Findings are generated from templates. Random values are hash-derived; none is a real credential.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
    when,
)

from riskloom.functions.draws import random_int
from riskloom.functions.expressions import typed_literal
from riskloom.llm.secrets import CONTEXT_CHARS, DICTIONARY

# In a template, <x8> expands to 8 random elements of alphabet x, and <x8-20> to between 8 and 20.
ALPHABETS = {
    "a": [*string.ascii_letters, *string.digits],
    "b": [*string.ascii_letters, *string.digits, "+", "/"],
    "d": [*string.digits],
    "h": [*"0123456789abcdef"],
    "k": [*string.ascii_uppercase, *"234567"],
    "l": [*string.ascii_lowercase],
    "m": [*string.ascii_uppercase],
    "n": [*string.ascii_lowercase, *string.digits],
    "p": [*string.ascii_letters, *string.digits, *"!#%&*^_"],
    "u": [word.upper() + "_" for word in DICTIONARY],
    "w": DICTIONARY,
    "c": [word.capitalize() for word in DICTIONARY],
}

PROVIDER_KEY_TEMPLATES = [
    "AKIA<k16>",
    "ASIA<k16>",
    "AIza<a35>",
    "ghp_<a36>",
    "glpat-<a20>",
    "sk-<a32-48>",
    "sk_live_<a24>",
    "xoxb-<d11>-<d12>-<a24>",
    "eyJ<a17-33>.eyJ<a30-90>.<a43>",
    "-----BEGIN PRIVATE KEY-----\n<b200-400>\n-----END PRIVATE KEY-----",
]
RANDOM_TOKEN_TEMPLATES = ["<a24-64>", "<b40>", "<b42>=="]
PASSWORD_TEMPLATES = ["<p8-20>", "<a8-24>", "<n8-32>", "<h12-31>", "<l5-9><d2-4>!"]
# Typical user-chosen passwords: words, numbers and passphrases.
HUMAN_PASSWORD_TEMPLATES = [
    "<l6-12>",
    "<d6-12>",
    "<l16-30>",
    "<l4-7>-<l4-7>-<l4-7>",
    "<m1><l4-8><d1-4>",
    "<l5-8><d1-3>",
    "<m1><l3-6><m1><l3-6><m1><l3-6>",
    "<w2><d1-3>",
    "<w2>",
]
HASH_TEMPLATES = ["<h32>", "<h40>", "<h64>", "<h8>-<h4>-<h4>-<h4>-<h12>"]
IDENTIFIER_TEMPLATES = [
    "<w1><c3-5>",
    "<c3-4><d1-2>",
    "<w1>/<w1>/v<d1>/<w2>",
    "<w1>-<w1>-<w1>-v<d1-4>",
    "<l14-24><d1-2>",
    "<m2-5><l3-6><m1><l4-7><m1><l4-7>",
    "<l3-6><m1><l3-7><m1><l3-7><m1><l3-7>",
    "<l4-9>_<l3-8>_<l3-8><d1-2>",
]
NOUN_TEMPLATES = ["<l6-12>", "<l4-9>_<l2-6>", "<l4-9>_<l2-6><d1>"]
PLACEHOLDER_TEMPLATES = [
    "your_<w1>_here",
    "<u2-3>HERE",
    "${<u2>KEY}",
    "{{<w1>.<w1>}}",
    "<w1>.get<c1-2>(",
    "string",
    "xxxxxxxxxxxxxxxx",
    "********",
    "changeme",
    "0000000000000000",
    "sk-xxxxxxxxxxxxxxxxxxxxxxxx",
    "<l3-8>.<u1-2>KEY",
    "$<u1-2>KEY",
]

PROSE_CONTEXTS = ["<l3-8> <l2-5> <l3-9> ", "<l4-9>, <l2-4> <l3-7>. ", "<l5-8>\n", ""]
SECRET_CONTEXTS = [
    'token = "',
    "password=",
    "api_key: ",
    '"client_secret": "',
    "export DB_PASSWORD=",
    "pwd: '",
    "Authorization: Bearer ",
    "secret_access_key = ",
    "postgres://<l4-8>:",
    "?access_token=",
]
BENIGN_CONTEXTS = [
    "commit ",
    "sha256:",
    "md5 checksum ",
    '"integrity": "sha512-',
    "request id ",
    'uuid = "',
    "etag: ",
    "build ",
    "order ",
    "digest=",
    "data:image/<l3>;base64,",
]
AMBIGUOUS_CONTEXTS = [
    "the secret: ",
    "<l3-8> key: ",
    "next token: ",
    "primary key: ",
    "sort_key = ",
]

PATHS = ["", "crawl<d1-2>", "src/<l4-9>.py", "notes/<l4-9>.txt"]
SECRET_PATHS = [*PATHS, *PATHS, ".env", "config/<l4-9>.yaml", "tests/<l4-9>.py"]
BENIGN_PATHS = [*SECRET_PATHS, "docs/<l4-9>.md", "package-lock.json"]

# Each case is (is_secret, value templates, templates for the preceding context).
CASES = [
    (True, PROVIDER_KEY_TEMPLATES, PROSE_CONTEXTS),
    (
        True,
        PROVIDER_KEY_TEMPLATES + RANDOM_TOKEN_TEMPLATES,
        PROSE_CONTEXTS + SECRET_CONTEXTS,
    ),
    (True, PASSWORD_TEMPLATES, SECRET_CONTEXTS),
    (True, HASH_TEMPLATES + RANDOM_TOKEN_TEMPLATES, SECRET_CONTEXTS),
    (True, HUMAN_PASSWORD_TEMPLATES, SECRET_CONTEXTS),
    (
        True,
        HASH_TEMPLATES + RANDOM_TOKEN_TEMPLATES + PASSWORD_TEMPLATES,
        AMBIGUOUS_CONTEXTS[:3],
    ),
    (False, HASH_TEMPLATES, PROSE_CONTEXTS),
    (False, [*HASH_TEMPLATES, *RANDOM_TOKEN_TEMPLATES, "<b60-300>"], BENIGN_CONTEXTS),
    (False, IDENTIFIER_TEMPLATES, PROSE_CONTEXTS + BENIGN_CONTEXTS[:4]),
    (False, NOUN_TEMPLATES, AMBIGUOUS_CONTEXTS),
    (False, PLACEHOLDER_TEMPLATES, SECRET_CONTEXTS),
]


def generate_synthetic_findings(spark: SparkSession, n_rows: int = 2400) -> DataFrame:
    """Generate deterministic rows of ``value``, ``before``, ``after``, ``path``, ``is_secret``."""
    paths = {True: SECRET_PATHS, False: BENIGN_PATHS}
    cases = [
        {
            "is_secret": is_secret,
            "forms": [
                values,
                PROSE_CONTEXTS,
                contexts,
                PROSE_CONTEXTS,
                paths[is_secret],
            ],
        }
        for is_secret, values, contexts in CASES
    ]
    cases_col = typed_literal(
        cases, "array<struct<is_secret: boolean, forms: array<array<string>>>>"
    )
    case = cases_col[(col("id") % len(cases)).cast("int")]
    parts = transform(
        case["forms"],
        lambda templates, i: _fill_template(_random_element(templates, i), i),
    )
    ids_df = spark.range(n_rows, numPartitions=1)
    return ids_df.withColumns(
        {"is_secret": case["is_secret"], "parts": parts}
    ).selectExpr(
        "parts[0] as value",
        f"right(parts[1] || parts[2], {CONTEXT_CHARS}) as before",
        "' ' || parts[3] as after",
        "parts[4] as path",
        "is_secret",
    )


def _random_element(choices: Column, *hash_keys: Column) -> Column:
    return choices[
        random_int(size(choices), "id", *hash_keys, seed="findings").cast("int")
    ]


def _fill_template(template: Column, part_idx: Column) -> Column:
    alphabets = typed_literal(ALPHABETS, "map<string,array<string>>")

    def expand_token(token: Column, token_idx: Column) -> Column:
        min_count = regexp_extract(token, r"\d+", 0).cast("int")
        max_count = regexp_extract(token, r"(\d+)>", 1).cast("int")
        positions = sequence(
            lit(1), _random_element(sequence(min_count, max_count), part_idx, token_idx)
        )
        alphabet = alphabets[substring(token, 2, 1)]
        samples = transform(
            positions, lambda i: _random_element(alphabet, part_idx, token_idx, i)
        )
        return when(token.startswith("<"), array_join(samples, "")).otherwise(token)

    tokens = regexp_extract_all(template, lit("<[^>]+>|[^<]+"), 0)
    return array_join(transform(tokens, expand_token), "")
