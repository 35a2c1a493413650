"""Generators for small input tables with edge-case values. All customers, lenders and corrupt cells are synthetic."""

import io
import math
import random
import zipfile
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

from payrank.schema import CATEGORIES, PANEL_COLUMNS, PANEL_TYPES
from tests.support import write_file

HOT_CUSTOMER = 999
NON_FINITE = [None, math.nan, math.inf, -math.inf]
MONTHS = [
    "2024-12",
    "2025-1",
    "2025-01",
    "2025-03",
    "2025-08",
    "2025-9",
    "2025-09",
    "2025-10",
    "2025-11",
    "2025-12",
]
BAD_MONTHS = [
    None,
    "",
    "2025-13",
    "2025-00",
    " 2025-04",
    "2025-11\n",
    "2025-03-15",
    "202508",
    "0000-01",
    "２０２５-01",
]
DATES = [
    "2026-01-01",
    "2027-03-01",
    "2024/02/29",
    "2021-11-23 10:20:30",
    "2019/05/01 00:00:00",
    "1500-03-01",
]
BAD_DATES = [
    None,
    "",
    "2025-02-30",
    "2025/01-01",
    "2025-1-1",
    "0000-00-00",
    "2025-01-01T00:00:00",
    "2025-01-01\n",
    "x",
]
NUMBER_TEXTS = [
    *(
        "0",
        "1",
        " 1 ",
        "+7",
        "-0.5",
        "007",
        "1.0",
        "3.",
        ".5",
        "2e3",
        "1.5E+1",
        "127.9",
        "128",
        "-128.9",
        "-129",
    ),
    *(
        "2147483648",
        "9007199254740993",
        "99999999999999999999",
        "1e999",
        "NaN",
        "Infinity",
        "12d",
        "1,5",
        "$ 90",
    ),
    *("１", "\t1", "1\n", "0x10", "1e", ".", "-", "", "  ", None),
]
_SPECIAL_CHAR_NAMES = ["a.b`c", "o'k\\", "${x}"]
_TEXT_VALUES = {
    "genero": [
        "M",
        "f",
        " hombre ",
        "\tMujer",
        "FEMENINO\xa0",
        "\u2003h\n",
        "M.",
        "otro",
        "",
        "SIN INFO",
        None,
    ],
    "rango_edad_probable": [
        "18-25",
        "26 - 35",
        "NO APLICA",
        "no aplica",
        "Más de 60",
        *_SPECIAL_CHAR_NAMES,
        "",
        None,
    ],
    "departamento": [
        "Norte",
        "norte",
        "Norte ",
        "Peña",
        "Pen\u0303a",
        "\uffee",
        "\U0001f4b0",
        "nota " * 300,
        "",
        None,
    ],
    "banco": [
        "Banco Uno",
        "Banco Uno",
        "Banco Uno",
        'Banco "Dos", S.A.',
        "sin_info",
        None,
    ],
    "tipo_documento": ["CC", "CC", "CC", "C.C.", "NIT", None],
}


def make_panel_row(rng: random.Random) -> dict:
    """Generate a customer-month row. About a third use the hot customer key; calls raise the payment probability."""

    def inject_edge_case(value, edge_cases: Sequence, probability: float = 0.1):
        return rng.choice(edge_cases) if rng.random() < probability else value

    was_called = rng.random() < 0.3
    row = {
        "identificacion": inject_edge_case(
            HOT_CUSTOMER if rng.random() < 1 / 3 else rng.randrange(150),
            [None, -1, 2**62],
        ),
        "mes": inject_edge_case(rng.choice(MONTHS), BAD_MONTHS),
        **{name: rng.choice(values) for name, values in _TEXT_VALUES.items()},
        "antiguedad_deuda": inject_edge_case(
            str(date(2025, 12, 31) - timedelta(rng.randrange(2000))),
            DATES + BAD_DATES,
            0.3,
        ),
        "saldo_capital": inject_edge_case(
            round(rng.lognormvariate(14, 1.5), 2),
            [*NON_FINITE, 0.0, -0.0, -1.0, 5e5, 2e6, 1e7],
        ),
        "dias_mora": inject_edge_case(
            rng.randrange(200), [None, -1, 0, 30, 31, 90, 91, 9999], 0.3
        ),
        "meses_desde_ultimo_pago": inject_edge_case(
            float(rng.randrange(12)), [*NON_FINITE, -1.0], 0.6
        ),
        "duracion_llamadas_ultimos_6meses": inject_edge_case(
            float(was_called), [*NON_FINITE, 0.5], 0.05
        ),
        "pago": inject_edge_case(
            int(rng.random() < (0.45 if was_called else 0.03)),
            [None, None, 2, -1],
            0.05,
        ),
    }
    for name in PANEL_COLUMNS:
        row.setdefault(name, inject_edge_case(rng.randrange(2), [None, 2, 3], 0.05))
    if row["mes"] in ("2025-10", "2025-12") and rng.random() < 0.1:
        row |= {"banco": "Banco Nuevo", "rango_edad_probable": "76+"}
    return row


def make_panel_rows(n_rows: int = 900, seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    rows = [make_panel_row(rng) for _ in range(n_rows)]
    rows += rng.sample(rows, n_rows // 30)
    rows_with_ids = [
        {"row_id": 3 * index - 40, **row} for index, row in enumerate(rows)
    ]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def make_sheet_rows(n_rows: int, seed: int = 8) -> list[list]:
    """Generate panel rows for a worksheet, nulling values it cannot store: non-finite numbers and empty strings."""
    rng = random.Random(seed)
    rows = (
        [row[name] for name in PANEL_COLUMNS]
        for row in (make_panel_row(rng) for _ in range(n_rows))
    )
    return [
        [None if cell in NON_FINITE or cell == "" else cell for cell in row]
        for row in rows
    ]


def make_feed_rows(seed: int = 2) -> list[dict]:
    """Generate messages in arrival order, with timestamp ties, late arrivals and redeliveries (one heavily repeated)."""
    rng = random.Random(seed)
    timestamps = [
        datetime(2026, 1, 1, 23, 59, 59) + timedelta(hours=11 * step)
        for step in range(9)
    ]
    messages = [
        {"feed_id": feed_id, "sent_at": rng.choice(timestamps), **make_panel_row(rng)}
        for feed_id in range(300)
    ]
    deliveries = messages + rng.choices(messages, k=40) + [messages[7]] * 150
    rng.shuffle(deliveries)
    return deliveries


def make_score_rows(seed: int = 3) -> list[dict]:
    rng = random.Random(seed)
    months = [date(2025, month, 1) for month in (6, 8, 9, 10, 10, 11, 12)]
    months += [date(2025, 10, 31), date(2026, 1, 15), None]
    rows = []
    for index in range(900):
        month = rng.choice(months)
        label = (
            0
            if month == date(2025, 6, 1)
            else rng.choice([0] * 12 + [1] * 3 + [None, 2])
        )
        main_score = rng.choice(
            [rng.random() ** (1 if label else 2)] * 12
            + [0.15, 0.15, 0.85, 0.0, -0.0, 1.0, *NON_FINITE]
        )
        rows.append(
            {
                "row_id": 2 * index,
                "identificacion": rng.choice(
                    [None, HOT_CUSTOMER, HOT_CUSTOMER, *rng.choices(range(150), k=4)]
                ),
                "mes": month,
                "pago": label,
                "score_main": main_score,
                "score_base": rng.choice([round(rng.random(), 1)] * 20 + NON_FINITE),
            }
        )
    return rows


def make_text_rows(seed: int = 4) -> list[dict]:
    rng = random.Random(seed)
    return [
        {"line_id": line_id}
        | {
            name: rng.choice(NUMBER_TEXTS)
            for name, dtype in PANEL_TYPES.items()
            if dtype != "string"
        }
        | {name: rng.choice(_TEXT_VALUES[name]) for name in CATEGORIES}
        | {"mes": rng.choice([*MONTHS, *BAD_MONTHS, "20251", "202513"])}
        | {"antiguedad_deuda": rng.choice(DATES + BAD_DATES)}
        for line_id in range(300)
    ]


def make_term_rows() -> list[dict]:
    terms = [
        ("intercept", None, 0.0, 1.0, -1.0),
        ("intercept", "ignored", 0.5, 2.0, 0.25),
        ("saldo_capital", None, 5e6, 1e7, -0.2),
        ("dias_mora", None, 100.0, 5000.0, -0.3),
        ("meses_desde_ultimo_pago", None, 1.0, 3.0, -0.1),
        ("duracion_llamadas_ultimos_6meses", None, 0.0, 0.0, 0.9),
        ("cambio_mora", None, 3.0, 9000.0, 0.1),
        ("meses_en_cartera", None, 2.0, 200.0, -0.1),
        ("no_such_column", None, 2.0, 4.0, 0.3),
        ("DIAS_MORA", None, 1.0, 1.0, 0.2),
        ("dias_mora", "30", 1.0, 2.0, 0.1),
        ("banco", None, 1.0, 2.0, 0.1),
        ("banco", "Banco Uno", 0.5, 2.0, 0.4),
        ("banco", "Banco Uno", 0.0, 1.0, 0.1),
        ("banco", "sin_info", 0.0, 1.0, -0.2),
        ("rango_edad_probable", "o'k\\", 0.0, 1.0, 0.3),
        ("rango_edad_probable", "${x}", 0.0, 1.0, 0.2),
        ("genero", "M", 0.0, 1.0, 0.05),
        ("mes", "sin_info", 0.0, 1.0, 0.7),
        ("dias_mora_categoria", "critico", 0.0, 1.0, -0.15),
        ("sin_pago_previo", None, math.nan, 1.0, 5.0),
        ("sin_pago_previo", None, 0.0, 1.0, math.inf),
    ]
    fields = ("feature", "category", "center", "spread", "coefficient")
    model_terms = [
        (model_name, term) for model_name in ("basic", "full") for term in terms
    ]
    return [
        {
            "term_id": term_id,
            "model_name": model_name,
            **dict(zip(fields, term, strict=True)),
        }
        for term_id, (model_name, term) in enumerate(model_terms)
    ]


class RawCellXml(str):
    """Raw XML for a cell element, starting at its attributes, that is written to the worksheet verbatim."""


def make_workbook(
    rows: Sequence[Sequence],
    shared: bool = True,
    addresses: bool = True,
    damage=lambda xml: xml,
) -> bytes:
    """Build an XLSX file with `rows` in its first worksheet. Note that sheet1.xml holds the second worksheet."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    doc_rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: dict[str, int] = {}

    def build_cell_xml(value, row_num: int, col_index: int) -> str:
        col_letters = ("" if col_index < 26 else chr(64 + col_index // 26)) + chr(
            65 + col_index % 26
        )
        tag_prefix = f'<c r="{col_letters}{row_num}"' if addresses else "<c"
        if value is None:
            return "" if addresses else "<c/>"
        if isinstance(value, RawCellXml):
            return f"{tag_prefix} {value}</c>"
        if not isinstance(value, str):
            return f"{tag_prefix}><v>{value}</v></c>"
        if shared:
            return f'{tag_prefix} t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return f'{tag_prefix} t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{i}" Type="{doc_rels_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        package_rels_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_rels_ns}">{"".join(elements)}</Relationships>'

    rows_xml = "".join(
        (f'<row r="{row_num}">' if addresses else "<row>")
        + "".join(
            build_cell_xml(value, row_num, col_index)
            for col_index, value in enumerate(row)
        )
        + "</row>"
        for row_num, row in enumerate(rows, start=1)
    )
    shared_strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    members = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{doc_rels_ns}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{shared_strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main_ns}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": damage(
            f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_file_rows(payloads: Sequence[bytes], first_id: int = 1) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_name": "cartera.xlsx",
            "received_at": datetime(2026, 1, 1),
            "payload": payload,
        }
        for file_id, payload in enumerate(payloads, start=first_id)
    ]


def write_tables(data_dir: Path, **overrides: list[dict]) -> str:
    """Write all six input tables to `data_dir` as Parquet and return its path."""
    tables = {
        "debt_panel": make_panel_rows(),
        "panel_feed": make_feed_rows(),
        "panel_text": make_text_rows(),
        "score_log": make_score_rows(),
        "model_terms": make_term_rows(),
        "panel_workbooks": make_file_rows(
            [make_workbook([PANEL_COLUMNS, [7, "2025-01"]]), b"not a workbook"]
        ),
    }
    for table, rows in (tables | overrides).items():
        write_file(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)
