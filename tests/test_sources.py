import json
from datetime import datetime

import pytest
from riskloom.operators.impute import Filler
from riskloom.sources import model_store, storage
from riskloom.sources import output as publishing
from riskloom.sources.documents import from_column_documents, to_column_documents
from riskloom.sources.files import read_csv
from riskloom.sources.model_store import load_model
from riskloom.sources.output import JobOutput
from tests.support import read_published_table, report

# Synthetic test data.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        '""',
        'a,"b"',
        "back\\slash\\",
        '\\"',
        "#hash",
        "null",
        "\\N",
    ),
    *("unix\nline", "dos\r\nline", "\rmac", "tab\t", "é😀", "nul\0", "long, " * 50_000),
]


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    path = JobOutput(spark, "pairs", str(tmp_path)).csv(
        spark.sql("SELECT 1 AS a, 2 AS b")
    )
    assert read_csv(spark, path, "a int, b int", columns=["b"]).collect() == [(2,)]
    with pytest.raises(Exception, match="header"):
        read_csv(spark, path, "b int, a int").collect()


def test_column_documents_respect_row_limit_and_align_by_key(spark):
    df = spark.createDataFrame(
        list(enumerate(EDGE_CASE_TEXTS)), "id bigint, text string"
    )
    df = df.selectExpr("*", "length(text) / 3 as size")
    documents_df = to_column_documents(df, "id", rows_per_document=5)
    row_counts = [
        len(json.loads(row.document)["text"]) for row in documents_df.collect()
    ]
    assert sorted(row_counts) == [3, 5, 5, 5]
    assert (
        sorted(
            from_column_documents(documents_df, "document", "id", df.schema).collect()
        )
        == df.collect()
    )

    external_documents = [
        '{"_id": {"x": 1}, "size": {"2": 1, "1": 5}, "text": {"1": "a", "3": "c"}}',
        '{"size": {"4": 2}}',
    ]
    parsed_df = from_column_documents(
        spark.createDataFrame(external_documents, "string"), "value", "id", df.schema
    )
    assert sorted(parsed_df.collect()) == [
        (1, "a", 5),
        (2, None, 1),
        (3, "c", None),
        (4, None, 2),
    ]


@pytest.fixture
def connection(spark, tmp_path) -> dict:
    """Return JDBC options for an in-memory Derby database embedded in the test JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return {"url": f"jdbc:derby:memory:{tmp_path.name};create=true"}


def test_load_model_rejects_non_model_classes(spark, tmp_path):
    (tmp_path / "model.json").write_text('{"@model": "os:getcwd"}')
    with pytest.raises(ValueError, match="not a model class"):
        load_model(spark, str(tmp_path))


def make_capture(
    capture_id: int, kind: str, target: str, body: str | None, day: int = 1
) -> dict:
    captured_at = datetime(2024, 1, day)
    return {
        "capture_id": capture_id,
        "kind": kind,
        "target": target,
        "body": body,
        "captured_at": captured_at,
    }


def test_failed_rerun_preserves_last_published_version(spark, tmp_path):
    output = JobOutput(spark, "numbers", str(tmp_path))
    output.csv(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        output.csv(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken')) as id")
        )
    assert sorted(read_published_table(tmp_path, "numbers").id) == [0, 1, 2]


def test_crash_during_publish_preserves_previous_table_model_and_report(
    spark, tmp_path, monkeypatch
):
    output = JobOutput(spark, "numbers", str(tmp_path))

    def make_publish_steps(n: int) -> list:
        df, model = spark.range(n), Filler({"a": n})
        return [
            lambda: output.csv(df),
            lambda: output.model(model),
            lambda: output.report("n", [n]),
        ]

    def fail_after_partial_write(session, path: str, text: str) -> None:
        if text:
            storage.write_text(session, path, text[:2])
        raise OSError("this crash is made up for the test")

    for step in make_publish_steps(3):
        step()
    with monkeypatch.context() as patch:
        patch.setattr(publishing, "write_text", fail_after_partial_write)
        patch.setattr(model_store, "write_text", fail_after_partial_write)
        for step in make_publish_steps(5):
            pytest.raises(OSError, step)
    assert read_csv(spark, output.current(), "id long").count() == 3
    assert output.saved_model() == Filler({"a": 3}) and report(
        tmp_path, "numbers", "n"
    ) == [3]
    assert output.model(Filler({"a": 7})) == Filler({"a": 7})


@pytest.mark.parametrize("rows", [2, 2000])
def test_report_path_and_format_are_independent_of_size(spark, tmp_path, rows):
    df = spark.range(rows).selectExpr("nullif(id, 0) as n")
    JobOutput(spark, "numbers", str(tmp_path)).report("all", df)
    assert report(tmp_path, "numbers", "all") == [{"n": n or None} for n in range(rows)]
