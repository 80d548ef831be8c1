import random
import re
from itertools import accumulate

import xxhash

from riskloom.llm import jobs
from riskloom.llm.sentence_spans import remove_repeated_spans
from riskloom.llm.texts import ODD_MULTIPLIER
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    collect_sorted_records,
    add_conflicting_columns,
)


def split_sentences(text: str, longest: int = 30) -> list[str]:
    segments = []
    for sentence in re.findall(
        r"""(?=\S).*?(?:[.!?]["')\]]?(?=\s)|$)\s*""", text, re.A | re.M
    ):
        words = re.findall(r"\S+\s*", sentence, re.A)
        segment = ""
        for word in words:
            segment += word
            is_boundary = (
                xxhash.xxh3_64_intdigest(word.encode().lower().strip()) % 4 == 0
            )
            if is_boundary and len(words) > longest:
                segments, segment = [*segments, segment], ""
        segments += [segment] * bool(segment)
    return segments


def winnow_positions(words: list[bytes]) -> list[int]:
    """Return the start positions of the minimum-hash 30-word shingles in each 51-word window."""
    word_hashes = list(map(xxhash.xxh3_64_intdigest, words))
    base = int(ODD_MULTIPLIER)
    shingle_hashes, rolling_hash, outgoing_weight = [], 0, pow(base, 30, 2**64)
    for incoming, outgoing in zip(word_hashes, [0] * 30 + word_hashes):
        shingle_hashes.append(
            rolling_hash := (
                rolling_hash * base + incoming - outgoing * outgoing_weight
            )
            % 2**64
        )
    shingle_hashes, positions = shingle_hashes[29:], set()
    for start in range(len(words) - 50):
        min_hash = min(shingle_hashes[start : start + 22])
        positions.update(
            i for i in range(start, start + 22) if shingle_hashes[i] == min_hash
        )
    return sorted(positions)


def count_missed_windows(texts: list[str], results: list[dict]) -> int:
    """Count repeated 51-word windows with under 30 words removed, less two for chance matches."""
    seen, missed = set(), 0
    for text, row in zip(texts, results, strict=True):
        removed_offsets = {
            offset
            for span in row["removed"]
            for offset in range(span["start"], span["end"])
        }
        is_removed = [
            word.start() in removed_offsets for word in re.finditer(r"\S+", text, re.A)
        ]
        words = text.encode().lower().split()
        for start in range(len(words) - 50):
            window = b" ".join(words[start : start + 51])
            missed += window in seen and sum(is_removed[start : start + 51]) < 30 - 2
            seen.add(window)
    return missed


def reference_deduplicate_spans(texts: list[str]) -> list[str]:
    seen, results = set(), []
    for text in texts:
        sentences = split_sentences(text)
        words_by_sentence, removed_indices = [
            sentence.encode().lower().split() for sentence in sentences
        ], set()

        def meets_min_length(start: int, end: int) -> bool:
            return sum(map(len, words_by_sentence[start:end])) >= (
                20 if end - start >= 3 else 30
            )

        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                if meets_min_length(start + 1, end) and meets_min_length(
                    start, end - 1
                ):
                    break
                if meets_min_length(start, end):
                    span = b"".join(sum(words_by_sentence[start:end], []))
                    removed_indices.update(range(start, end) if span in seen else [])
                    seen.add(span)
        keep_mask = [
            i not in removed_indices
            for i, words in enumerate(words_by_sentence)
            for _ in words
        ]
        doc_words = text.encode().lower().split()
        initial_keep_mask = list(keep_mask)
        for start in winnow_positions(doc_words):
            shingle = tuple(doc_words[start : start + 30])
            if shingle in seen and sum(initial_keep_mask[start : start + 30]) > 2:
                keep_mask[start : start + 30] = [False] * 30
            seen.add(shingle)
        keep_flags, output_words = iter(keep_mask), []
        for sentence in split_sentences(text, longest=len(text)):
            words = re.findall(r"\S+\s*", sentence, re.A)
            remaining_words = [word for word in words if next(keep_flags)]
            output_words += (
                remaining_words if remaining_words == words or len(words) > 100 else []
            )
        results.append(re.match(r"\s*", text, re.A)[0] + "".join(output_words))
    return results


def test_corpus_span_deduplication_matches_brute_force(spark, tables):
    texts = tables.rows("FROM documents", "doc_id").text.tolist()
    actual = collect_sorted_records(
        jobs.documents_without_repeats(spark, tables.folder)
    )
    assert [row["text"] for row in actual] == reference_deduplicate_spans(texts)
    assert [row["has_repeats"] for row in actual] == [
        row["text"] != text for row, text in zip(actual, texts)
    ]
    for row, text in zip(actual, texts):
        for span in reversed(row["removed"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["text"]


def test_detects_all_repeated_windows_in_corpus(spark, tables):
    texts = tables.rows("FROM documents", "doc_id").text.tolist()
    missed = count_missed_windows(
        texts,
        collect_sorted_records(jobs.documents_without_repeats(spark, tables.folder)),
    )
    assert missed == 0


def test_detects_51_word_overlaps_and_removes_only_affected_sentences(spark):
    # Synthetic passages: some cross two sentence boundaries, others have no punctuation or hash boundary.
    passages = [generate_text(n, 75, 25).split()[12:63] for n in range(20)]
    non_boundary_words = [
        word for word in "abcdefgh" if xxhash.xxh3_64_intdigest(word) % 4
    ]
    passages += [
        random.Random(n).choices(non_boundary_words, k=51 + 10 * n) for n in range(20)
    ]
    unique_words_by_doc = [
        [f"w{doc_id}x{position}" for position in range(10)] for doc_id in range(80)
    ]
    texts = [
        "\n".join(
            map(" ".join, [unique[:5], [unique[0], *shared, unique[9]], unique[5:]])
        )
        for unique, shared in zip(unique_words_by_doc, passages * 2)
    ]
    actual = collect_sorted_records(remove_repeated_spans(documents(spark, texts)))
    missed = count_missed_windows(texts, actual)
    assert missed == 0
    assert [row["text"] for row in actual[:40]] == texts[:40]
    for row, unique, text in zip(actual[40:], unique_words_by_doc[40:], texts[40:]):
        words = row["text"].split()
        assert words[:5] + words[-5:] == unique and len(words) <= 12 + 2 * 21
        boundaries = set(accumulate(map(len, split_sentences(text, longest=len(text)))))
        has_long_sentence = len(text.split()) > 10 + 100
        assert (
            has_long_sentence
            or {offset for span in row["removed"] for offset in span.values()}
            <= boundaries
        )
        assert row["n_removed_sentences"] > 0


def test_frequent_passage_is_kept_only_at_first_occurrence(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    unique_pairs = [
        (generate_text(2 * i + 1, 16), generate_text(2 * i + 2, 16))
        for i in range(1500)
    ]
    shared = [f" {generate_text(0, 56)} " if i % 3 == 1 else " " for i in range(1500)]
    texts = [middle.join(pair) for middle, pair in zip(shared, unique_pairs)]
    actual = collect_sorted_records(
        remove_repeated_spans(documents(spark, list(enumerate(texts))[::-1]))
    )
    assert [row["text"] for row in actual] == texts[:2] + [
        " ".join(pair) for pair in unique_pairs[2:]
    ]
    assert (actual[4]["n_sentences"], actual[4]["n_removed_sentences"]) == (11, 7)


def test_span_removal_spreads_hot_doc_id_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    originals = [(doc_id, generate_text(doc_id, 24)) for doc_id in range(300)]
    quotes = [(300, f"{text} Quote {doc_id}.") for doc_id, text in originals]
    deduped_df = remove_repeated_spans(documents(spark, originals + quotes))
    actual = collect_sorted_records(
        deduped_df.selectExpr("*", "spark_partition_id() as task")
    )
    assert [(row["doc_id"], row["text"]) for row in actual[:300]] == originals
    assert sorted(row["text"] for row in actual[300:]) == sorted(
        f"Quote {n}." for n in range(300)
    )
    assert len({row["task"] for row in actual[300:]}) >= 4


def test_keeps_short_repeats_and_removes_long_repeated_sentences(spark):
    long_sentence = generate_text(1, 35, 35)
    three_sentences = generate_text(2, 24)
    texts = [
        f'Yes. No. Maybe. {long_sentence} Ünë "said so." {three_sentences}',
        f"Yes. No. Maybe.\nÉtoile 🙂\n{long_sentence.upper()}\n\nEnd",
        f"{generate_text(3, 24)} Between. {generate_text(3, 24)} {three_sentences.replace(' ', '  ')}",
    ]
    actual = [
        row["text"]
        for row in collect_sorted_records(
            remove_repeated_spans(documents(spark, texts))
        )
    ]
    assert actual == [
        texts[0],
        "Yes. No. Maybe.\nÉtoile 🙂\nEnd",
        f"{generate_text(3, 24)} Between. ",
    ]


def test_detects_repeated_passage_without_punctuation(spark):
    texts = [
        f"{generate_text(n, 40)} {generate_text(0, 55)} {generate_text(-n - 9, 40)}".replace(
            ".", ""
        )
        for n in (1, 2)
    ]
    first, second = collect_sorted_records(
        remove_repeated_spans(documents(spark, texts))
    )
    assert first["text"] == texts[0] and 80 <= len(second["text"].split()) < 95


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, generate_text(6)),
        (10, generate_text(7, 200_000)[-1_000:]),
    ]
    actual = collect_sorted_records(
        remove_repeated_spans(
            add_conflicting_columns(documents(spark, rows), "removed")
        )
    )
    assert len(actual) == len(rows)
    assert [
        row["doc_id"] for row in actual if row["text"] != dict(rows)[row["doc_id"]]
    ] == [10]
    assert [row["n_sentences"] for row in actual[:3]] == [0, 0, 0]
    assert_conflicting_columns_preserved(actual)
    assert not collect_sorted_records(remove_repeated_spans(documents(spark, [])))
    assert (
        collect_sorted_records(remove_repeated_spans(documents(spark, [None])))[0][
            "removed"
        ]
        == []
    )
