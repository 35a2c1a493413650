"""Workbook ingestion tests. All workbooks, including the corrupt ones, are synthetic."""

import gc
import re

import pyarrow as pa
import pytest

from payrank.plans.ingestion import ingest_workbooks
from payrank.queries import ingestion, live
from payrank.schema import PANEL_COLUMNS
from payrank.sources import workbooks, xlsx
from tests import samples
from tests.samples import RawCellXml, make_file_rows, make_workbook
from tests.support import assert_same_rows, column, create_input_df, collect_tuples


def create_workbooks_df(spark, *payloads):
    return create_input_df(spark, "panel_workbooks", make_file_rows(payloads))


def build_sheet_row(**cells) -> list:
    return [cells.get(name) for name in PANEL_COLUMNS]


@pytest.mark.parametrize(
    ("shared", "addresses"), [(True, True), (False, True), (False, False)]
)
def test_large_workbook_round_trips_when_sliced(
    spark, at_scale, out, shared, addresses
):
    rows = samples.make_sheet_rows(2500)
    rows[1200] = []
    headers = [f" {name.replace('_', ' ').title()} " for name in PANEL_COLUMNS]
    padding = [None] * 20
    sheet = [
        ["Notas", *padding, *headers[::-1]],
        *([None, *padding, *row[::-1]] for row in rows),
    ]
    workbooks_df = create_workbooks_df(spark, make_workbook(sheet, shared, addresses))

    assert workbooks.unpack(workbooks_df, columns=()).where("data_rows > 0").count() > 3
    expected = [
        (1, row_number, *row) for row_number, row in enumerate(rows, start=2) if row
    ]
    assert_same_rows(collect_tuples(ingest_workbooks(workbooks_df, out)), expected)


def test_casts_cells_to_column_types(spark, out):
    error_cell, true_cell = RawCellXml('t="e"><v>#N/A</v>'), RawCellXml(
        't="b"><v>1</v>'
    )
    rich_text_cell = RawCellXml(
        't="inlineStr"><is><r><rPr/><t>Ban</t></r><r><t>co</t></r><rPh><t>x</t></rPh></is>'
    )
    sheet = [
        [*PANEL_COLUMNS, "notas"],
        build_sheet_row(
            identificacion="9007199254740993",
            antiguedad_deuda=45658.75,
            mes=202501,
            dias_mora=RawCellXml("><v>1.2E+2</v>"),
        ),
        build_sheet_row(
            identificacion=1.5,
            antiguedad_deuda="45658",
            banco=rich_text_cell,
            dias_mora="N/D",
            pago=2**31,
        ),
        build_sheet_row(
            identificacion=error_cell,
            antiguedad_deuda=1e12,
            banco=true_cell,
            dias_mora="1e2",
            pago=true_cell,
        ),
        build_sheet_row(
            banco=RawCellXml('t="str"><f>A1</f><v> x </v>'),
            dias_mora="-7.0",
            pago=RawCellXml("><f>0+1</f><v>1</v>"),
        ),
        build_sheet_row(banco="", pago=RawCellXml('s="1">')),
        build_sheet_row(banco=error_cell),
        [*build_sheet_row(), "only a note"],
    ]
    ingested_df = ingest_workbooks(
        create_workbooks_df(spark, make_workbook(sheet)), out
    )
    actual_df = ingested_df.select(
        "sheet_row",
        "identificacion",
        "mes",
        "antiguedad_deuda",
        "banco",
        "dias_mora",
        "pago",
    )
    assert sorted(collect_tuples(actual_df)) == [
        (2, 9007199254740993, "202501", "2025-01-01", None, 120, None),
        (3, None, None, "45658", "Banco", None, None),
        (4, None, None, None, "TRUE", None, None),
        (5, None, None, None, " x ", -7, 1),
        (7, None, None, None, None, None, None),
        (8, None, None, None, None, None, None),
    ]


def test_quarantines_invalid_files_and_detects_duplicates(spark, out):
    valid_workbook = make_workbook(
        [
            [*PANEL_COLUMNS, "notas"],
            build_sheet_row(pago=1),
            [],
            build_sheet_row(pago=0),
        ]
    )
    workbooks_df = create_workbooks_df(
        spark,
        valid_workbook,
        valid_workbook[: len(valid_workbook) // 2],
        b"identificacion,mes",
        make_workbook([[*PANEL_COLUMNS[2:], " PAGO"], [1]]),
        make_workbook([PANEL_COLUMNS[2:], [1]]),
        make_workbook([PANEL_COLUMNS]),
        make_workbook([[], PANEL_COLUMNS]),
        valid_workbook,
        b"identificacion,mes",
    )
    assert sorted(collect_tuples(workbooks.validate(workbooks_df).drop("reason"))) == [
        (1, "ok", "", 1, 2, None),
        (2, "unreadable", None, None, None, None),
        (3, "unreadable", None, None, None, None),
        (4, "duplicate_header", "identificacion,mes", 0, 1, None),
        (5, "missing_column", "identificacion,mes", 0, 1, None),
        (6, "ok", "", 0, 0, None),
        (7, "missing_column", ",".join(sorted(PANEL_COLUMNS)), 0, 1, None),
        (8, "ok", "", 1, 2, 1),
        (9, "unreadable", None, None, None, 3),
    ]
    assert sorted(
        collect_tuples(
            ingest_workbooks(workbooks_df, out).select("file_id", "sheet_row")
        )
    ) == [(1, 2), (1, 4), (8, 2), (8, 4)]
    reasons = dict(
        collect_tuples((out / "quarantine").read().select("file_id", "reason"))
    )
    assert sorted(reasons) == [2, 3, 4, 5, 7, 9] and all(reasons.values())
    assert reasons[4] == "repeated headers: pago"


def test_corrupt_slice_quarantines_entire_file(spark, at_scale, out):
    corrupt_workbook = make_workbook(
        [PANEL_COLUMNS, *samples.make_sheet_rows(2500)],
        damage=lambda xml: xml.replace('r="A1500"', "<<"),
    )
    assert ingest_workbooks(create_workbooks_df(spark, corrupt_workbook), out).isEmpty()
    assert column((out / "quarantine").read(), "status", "file_id") == ["unreadable"]


def unpack_locally(payloads: list[bytes], n_slices: int = 1) -> list[dict]:
    tasks = [
        (file_id, payload, slice_no, n_slices)
        for file_id, payload in enumerate(payloads)
        for slice_no in range(n_slices)
    ]
    input_batch = pa.record_batch(
        list(zip(*tasks, strict=True)),
        names=["file_id", "payload", "slice_no", "slices"],
    )
    return [
        row
        for batch in xlsx.unpack(PANEL_COLUMNS, [input_batch])
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize(
    "respell",
    [
        lambda xml: re.sub(r"<(/?)", r"<\1x:", xml).replace("xmlns=", "xmlns:x="),
        lambda xml: xml.replace("<v>", "<!-- </row> --><v>"),
        lambda xml: xml.replace("<c ", "\n  <c ").replace("</row>", "\n</row>"),
    ],
    ids=["prefixed", "commented", "indented"],
)
def test_equivalent_xml_parses_to_same_rows(respell):
    sheet = [PANEL_COLUMNS, *samples.make_sheet_rows(1500)]
    original_rows, variant_rows = (
        sorted(
            (row["sheet_row"], row["cells"])
            for row in unpack_locally([payload], n_slices)
            if row["sheet_row"]
        )
        for payload, n_slices in (
            (make_workbook(sheet), 1),
            (make_workbook(sheet, damage=respell), 3),
        )
    )
    assert len(original_rows) == 1500 and variant_rows == original_rows


def test_unpack_does_not_raise_on_corrupt_files():
    valid_workbook = make_workbook([PANEL_COLUMNS, *samples.make_sheet_rows(2)])
    corrupt_workbooks = [
        valid_workbook[:offset] + bytes([value]) + valid_workbook[offset + 1 :]
        for offset in range(len(valid_workbook))
        for value in (0, 12, 14, 255)
    ]
    reports = [
        row for row in unpack_locally(corrupt_workbooks) if row["sheet_row"] is None
    ]
    assert [report["file_id"] for report in reports] == list(
        range(len(corrupt_workbooks))
    )


def test_header_summary_counts_variants_and_collisions(spark):
    headers = [["Días  Mora", "pago", "pago"], ["pago", " PAGO\t"], ["pago"]]
    workbooks_df = create_workbooks_df(
        spark, *(make_workbook([row]) for row in headers), b""
    )
    assert sorted(collect_tuples(workbooks.summarize_headers(workbooks_df))) == [
        (" PAGO\t", "pago", 1, 1),
        ("Días  Mora", "días__mora", 1, 0),
        ("pago", "pago", 3, 2),
    ]


def test_read_folder_loads_xlsx_files_recursively(spark, out, tmp_path):
    (tmp_path / "in" / "north").mkdir(parents=True)
    for name in ("a.xlsx", "north/B.XLSX", "readme.txt"):
        (tmp_path / "in" / name).write_bytes(
            make_workbook([PANEL_COLUMNS, build_sheet_row(pago=1)])
        )
    assert (
        ingest_workbooks(
            workbooks.read_folder(spark, str(tmp_path / "in")), out
        ).count()
        == 2
    )


def test_ingestion_queries_are_consistent_on_shared_workbooks(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows_by_file = (
        ingestion.workbook_ingest(spark, data_dir).toPandas().groupby("file_id")
    )
    validation_results = ingestion.workbook_validation(spark, data_dir).collect()
    assert dict(rows_by_file.size()) == {
        row.file_id: row.data_rows
        for row in validation_results
        if row.status == "ok" and row.data_rows
    }

    totals_by_file = {
        file_id: (
            len(file_pdf),
            sum(file_pdf.pago == 1),
            file_pdf.identificacion.nunique(),
            float(file_pdf.saldo_capital.sum()),
        )
        for file_id, file_pdf in rows_by_file
    }
    expected = [
        (row.file_id, row.status, *totals_by_file.get(row.file_id, (0, 0, 0, 0.0)))
        for row in validation_results
    ]
    assert_same_rows(
        collect_tuples(live.stream_workbook_ingest(spark, data_dir)), expected
    )

    column_names = {
        header.column_name
        for header in ingestion.normalize_headers(spark, data_dir).collect()
    }
    assert column_names >= set(PANEL_COLUMNS) and all(
        xlsx.normalize_header(name) == name for name in column_names
    )


def test_shared_workbook_row_matches_expected_values(spark, data_root):
    actual_df = ingestion.workbook_ingest(spark, str(data_root / "sf0.01")).where(
        "file_id = 3 AND sheet_row = 2"
    )
    string_values = (
        "2025-04",
        "Femenino",
        "26-35",
        "Lumbuscel",
        "Banco Xenquenta",
        "CC",
        "2024-10-30",
    )
    assert collect_tuples(actual_df) == [
        (3, 2, 1003000003957, *string_values, 759671.0, 42, 1.0, 1, 0, 0, 0, 0, 0.0, 0)
    ]


def test_slices_only_files_exceeding_target_task_size(spark, at_scale):
    small_workbook, large_workbook = (
        make_workbook([PANEL_COLUMNS, *samples.make_sheet_rows(n_rows)])
        for n_rows in (1, 400)
    )
    slice_counts = dict(
        collect_tuples(
            workbooks.unpack(
                create_workbooks_df(spark, large_workbook, *[small_workbook] * 20), ()
            )
            .groupBy("file_id")
            .count()
        )
    )
    assert slice_counts.pop(1) > 1 and set(slice_counts.values()) == {1}


def test_unpack_yields_batches_incrementally():
    truncated_workbook = make_workbook(
        [["pago"], *([n] for n in range(30_000))], damage=lambda xml: xml[:-30]
    )
    input_batch = pa.record_batch(
        {
            "file_id": [1],
            "payload": [truncated_workbook],
            "slice_no": [0],
            "slices": [1],
        }
    )
    first_batch, *_, last_batch = xlsx.unpack(["pago"], iter([input_batch]))
    assert (
        first_batch["error"].null_count == len(first_batch)
        and "ParseError" in last_batch["error"][-1].as_py()
    )


def test_caches_column_numbers_and_disables_gc_while_parsing(monkeypatch):
    gc_states = []
    original_column_number = xlsx._column_number
    monkeypatch.setattr(
        xlsx,
        "_column_number",
        lambda letters: gc_states.append(gc.isenabled())
        or original_column_number(letters),
    )
    rows = unpack_locally(
        [make_workbook([PANEL_COLUMNS, *samples.make_sheet_rows(50)])] * 2
    )
    assert (
        len(rows) == 2 * 51
        and gc_states == [False] * len(PANEL_COLUMNS)
        and gc.isenabled()
    )
