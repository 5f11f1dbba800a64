from airtally.llm.line_dedup import drop_frequent_lines
from tests.llm.corpus import documents, collect_sorted_rows


def run_line_dedup(spark, rows) -> list[tuple]:
    return collect_sorted_rows(
        drop_frequent_lines(documents(spark, rows), min_documents=3, min_length=4)
    )


def test_keeps_frequent_line_only_in_last_document(spark):
    rows = [
        (1, "a\n\t MENU\r\nb\nmenu"),
        (2, "Menu"),
        (3, "menu\n\nmenu\n"),
        (4, "\xa0menu"),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, 4, 2, "a\nb"),
        (2, 1, 1, ""),
        (3, 4, 0, "menu\n\nmenu\n"),
        (4, 1, 0, "\xa0menu"),
    ]


def test_keeps_lines_below_min_length_or_document_frequency(spark):
    rows = [
        (1, "😀😀😀\nrare\nrare\nÉÉÉÉ"),
        (2, "😀😀😀\nrare\néééé"),
        (3, " 😀😀😀 \néééé"),
    ]
    assert [(row[0], row[3]) for row in run_line_dedup(spark, rows)] == rows


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    rows = [
        (None, "menu\nx"),
        (1, "menu\nonce"),
        (1, "menu\nonce"),
        (2, "menu\nonce"),
        (3, None),
    ]
    assert run_line_dedup(spark, [*rows, (4, "")]) == [
        (None, 2, 1, "x"),
        (1, 2, 1, "once"),
        (1, 2, 1, "once"),
        (2, 2, 0, "menu\nonce"),
        (3, 1, 0, ""),
        (4, 1, 0, ""),
    ]
    assert run_line_dedup(spark, []) == []


def test_handles_document_with_many_lines(spark):
    rows = [(1, "menu\nx\n" * 150_000), (2, "menu"), (3, "menu")]
    assert run_line_dedup(spark, rows)[0] == (1, 300_001, 150_000, "x\n" * 150_000)
