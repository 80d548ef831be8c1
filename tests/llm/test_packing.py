import math
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from riskloom.llm import jobs
from riskloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit,
    pack_pieces,
)
from riskloom.llm.texts import Texts
from riskloom.llm.tokens import CachingEncoder, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted_records,
    add_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　a1.,é🙂'",
    "'s",
    " the",
    "  ",
    "<|endoftext|>",
    "—",
]


def definition(filename: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return CachingEncoder(definition(request.param))


def validate_sequence_lengths(
    pieces: list[dict], config: PackingConfig
) -> list[list[int]]:
    """Assert that each sequence is contiguous and within capacity; return its piece lengths."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(sequences[piece["sequence_id"]])
        sequences[piece["sequence_id"]].append(piece["length"])
    for lengths in sequences.values():
        usage = [sum(lengths), len(lengths), sum(length**2 for length in lengths)]
        assert (np.array(usage) <= config.capacity).all()
    return list(sequences.values())


@example(["\n\n<|endoftext|>"])
@example(["\n\n", "a"])
@example(["End.\n\n", "", "Next  ", "last"])
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_full_text_tokenization(encoder, texts):
    ids, offsets = encoder.encode(Texts([text.encode() for text in texts]))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_documents_are_chunked_correctly_and_packed_near_optimally(
    spark, tables, ids_of
):
    pieces = collect_sorted_records(jobs.packed_pieces(spark, tables.folder))
    expected = []
    for doc_id, text in tables.rows("FROM documents", "doc_id").text.items():
        ids = np.array(ids_of(text), "<u4")
        ends = sorted(range(len(ids), 0, -2048))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == expected
    lengths = [piece["length"] for piece in pieces]
    lower_bound = max(
        math.ceil(sum(lengths) / 2048), sum(length > 1024 for length in lengths)
    )
    assert (
        len(validate_sequence_lengths(pieces, PackingConfig()))
        <= 1.005 * lower_bound + 1
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, ids_of):
    rows = [*EDGE_CASE_ROWS, (9, " a" * 2047), (10, " a" * 2048)]
    pieces = tokenize_into_pieces(
        add_conflicting_columns(documents(spark, rows), "piece", "ids")
    )
    packed = pack_pieces(
        add_conflicting_columns(pieces, "Offset", "sequence_id"), pool_pieces=4
    )
    actual = collect_sorted_records(packed)
    assert_conflicting_columns_preserved(actual)
    validate_sequence_lengths(actual, PackingConfig())
    lengths = sorted(
        (row["doc_id"], row["piece"], row["length"])
        for row in actual
        if row["doc_id"] in (1, 2, 9, 10)
    )
    assert lengths == [(1, 0, 1), (2, 0, 1), (9, 0, 2048), (10, 0, 1), (10, 1, 2048)]

    restored, total_tokens = defaultdict(dict), 0
    for sequence in collect_sorted_records(assemble_sequences(packed), "sequence_id"):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        total_tokens += len(ids)
        for piece in sequence["pieces"]:
            restored[piece["doc_id"]][piece["piece"]] = ids[piece["offset"] :][
                : piece["length"]
            ]
    expected = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert total_tokens == sum(len(ids) for _, ids in expected)
    for doc_id, ids in expected:
        assert [
            token for _, tokens in sorted(restored[doc_id].items()) for token in tokens
        ] == ids


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_best_fit_matches_reference_under_all_three_constraints(rule):
    config = PackingConfig(100, 4, 4000, rule, (1.0, 0.37, 0.61))
    lengths = np.sort(np.random.default_rng(0).integers(1, 64, 400))[::-1]
    remaining_capacity, expected = {}, []
    for piece_index, length in enumerate(lengths):
        demand = np.array([length, 1, length**2])
        residuals = {
            sequence_id: (available - demand) / config.capacity * config.weights
            for sequence_id, available in remaining_capacity.items()
            if (available >= demand).all()
        }
        cost_fn = np.linalg.norm if rule == "residual_norm" else np.sum
        best_id = min(
            residuals,
            key=lambda sequence_id: cost_fn(residuals[sequence_id]),
            default=piece_index,
        )
        remaining_capacity[best_id] = (
            remaining_capacity.get(best_id, config.capacity) - demand
        )
        expected.append(best_id)
    assert best_fit(lengths, config)[0].tolist() == expected


def test_enforces_document_and_attention_limits_and_distributes_duplicate_rows(spark):
    pieces = spark.range(600).selectExpr("1L as doc_id", "0 as piece", "10L as length")
    for config, max_pieces in [
        (PackingConfig(100), 10),
        (PackingConfig(100, 3), 3),
        (PackingConfig(100, 9, 450), 4),
    ]:
        sequences = validate_sequence_lengths(
            collect_sorted_records(pack_pieces(pieces, config, pool_pieces=200)), config
        )
        assert (
            max(map(len, sequences)) == max_pieces
            and len(sequences) <= 600 / max_pieces + 3
        )
    null_length_df = pieces.withColumn("length", lit(None).cast("long"))
    assert [
        row["offset"] for row in collect_sorted_records(pack_pieces(null_length_df))
    ] == [0] * 600
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_pieces(pieces, PackingConfig(100, attention=99))


def test_empty_table_has_no_pieces(spark):
    assert not collect_sorted_records(
        pack_pieces(tokenize_into_pieces(documents(spark, [])))
    )
