"""Generate a small season of exports by randomly sampling dirty and edge-case values.

All data is synthetic, including the names and the corrupted text.
"""

import random
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from matricula.sources.exports import EXPORTS, MASTER
from tests.support import NO_BREAK_SPACE, PRIVATE_USE, REPLACEMENT

LOAD_DATES = [*(date(2025, 7, day) for day in (1, 15, 21, 29)), date(2025, 8, 5)]

JUNK_VALUES = [
    None,
    None,
    "",
    " ",
    "None",
    "nan",
    "-",
    REPLACEMENT,
    f"\t{NO_BREAK_SPACE}",
    'a"b,\\\r\nc',
]
NUMBERS = [
    *[
        "0",
        "1",
        "2",
        "2",
        "2.0",
        "2,7",
        "-2,7",
        "+3",
        "1e2",
        "5.",
        ".5",
        "1 000",
        "1,234.5",
        "12d",
    ],
    *[
        "250",
        "250,00",
        "0.00005",
        "-0.005",
        "999999.99995",
        "2147483648",
        "1e30",
        "10%",
        "0x1F",
    ],
    f"1{NO_BREAK_SPACE}000",
]
PRIORITIES = ["1", "1", "1", "2", "2.0", "20", "21", "0", "-1", "2.5"]
FLAGS = ["Да", "ДА", "нет", "Нет", "1", "0", "Yes", "no", "true", "False", "+"]
DATES = [
    *[
        "03.07.2025",
        "3.7.2025 9:05:01",
        "2025-07-03",
        "2025-7-4 23:59:59",
        "31.02.2025",
    ],
    *["03.07.2025 10:15", "03.07.2025 24:00:00", "29.02.2024", "3.7.25"],
]
BACHELOR_PROGRAMS = [
    *["Прикладная ботаника"] * 6,
    *[
        "Прикладная ботаникв",
        "Прикладная ботаникв",
        "Прикладнвя ботаникв",
        "Прикладнвя бтаникв",
    ],
    *["прикладная ботаника", "Прикладная механика", "Право", "Право", "Прав", "Права"],
]
MASTER_PROGRAMS = [
    *[
        "Финансы",
        "Финансы / Finance",
        "Финансы (ОНЛАЙН)",
        "38.04.01  Финансы",
        "финансы",
    ],
    *[
        "Право / Бизнес",
        "Право (Север) и (Юг)",
        "Морская логистика",
        "Морская логистка",
    ],
    *[
        "ИТОГО: 5",
        "Всего",
        "Итоговый проект",
        "(online)",
        "Аудит / Audit\nвторая строка",
    ],
]
STATUSES = [
    "Оплачен",
    "Оплачен",
    "Не оплачен",
    "Неоплачен",
    "Оплачен частичн",
    "Ожидает оплаты",
]
NAMES = [
    "Тестова Анна Петровна",
    "Тестова Ана Петровна",
    "Тестов Антон Петрович",
    "Образцов Олег",
]
CONTRACTS = [f"K{n}" for n in range(40)]
APPLICANTS = [f"A{n}" for n in range(30)] + ["A0"] * 12
LABELS = [
    *[
        "Очное обучение",
        "Очно-заочное обучение",
        "очное обучение",
        "ИТОГО",
        "Итого по форме",
    ],
    *[
        "Направление подготовки 1",
        'Направление подготовки "2", вечер',
        *MASTER_PROGRAMS[:8],
    ],
]

VALUE_POOLS = {
    "id id_application": [
        *(
            template.format(n)
            for n in range(90)
            for template in ("{}", "{}.0", "00-{}", "00-{:09}")
        ),
        *["-7", "-0.5", "4.2e1", "1e25", "-12e45", "1e999", "00-x", "00-" + "9" * 25],
    ],
    "nomer dogovor scep schedule_code": [f"N{n}" for n in range(70)]
    + ["x" * 50 + s for s in "ab"],
    "payment_id": [*map(str, range(60)), "007", "+8", "9.0", "-3", "9" * 19],
    "contract_code": CONTRACTS,
    "contract_code_ref": [*CONTRACTS, "unknown"],
    "code_applicant applicant_code reg_number": APPLICANTS,
    "uniq_code": [
        *map(str, range(100, 400)),
        "101.0",
        "102.5",
        "103.5",
        "0",
        "1e19",
        "нет",
    ],
    "full_name applicant_name": NAMES,
    "city": ["Север", "Север", "Юг"],
    "priority": PRIORITIES,
    "criteria_value": ["0", "1", "2,0", "-2,7", ".5", "собеседование"] * 4,
    "is_active": ["2", "2", "2,9", "1"],
    "payment_status": STATUSES,
    "payment_method": [
        "Кредит",
        "образовательный КРЕДИТ",
        "материнский капитал",
        "Свои средства",
    ],
    "all_vi_passed has_files has_errors deletion_mark has_security_payment": FLAGS,
    "contract_date start_date end_date payment_date payment_date_upload": DATES,
}
_POOL_BY_COLUMN = {
    column: pool for columns, pool in VALUE_POOLS.items() for column in columns.split()
}


def _random_cell(rng, pool):
    if rng.random() < 0.1:
        return rng.choice(JUNK_VALUES)
    noise_templates = ["{}"] * 16 + [
        " {}",
        "{} ",
        NO_BREAK_SPACE + "{}\n",
        "{} " + PRIVATE_USE,
    ]
    return rng.choice(noise_templates).format(rng.choice(pool))


def _get_value_pool(export, column):
    if column in ("program", "specialization", "program_name"):
        return MASTER_PROGRAMS if export.feed == MASTER else BACHELOR_PROGRAMS
    return _POOL_BY_COLUMN.get(column, NUMBERS)


def _make_export_table(rng, export, num_rows):
    rows = []
    for row_id in rng.sample(range(10 * num_rows), num_rows):
        cells = {
            column: _random_cell(rng, _get_value_pool(export, column))
            for column in export.columns
        }
        if rows and rng.random() < 0.3:
            changed_column = rng.choice(export.columns)
            cells = rng.choice(rows) | {changed_column: cells[changed_column]}
        rows.append(
            cells
            | {
                "row_id": row_id,
                "load_date": rng.choice(LOAD_DATES),
                "source_file": "f",
            }
        )
    if export.entity in ("schedules", "payments"):
        rows += rows[: num_rows // 10]
    metadata_fields = {
        "row_id": pa.int64(),
        "load_date": pa.date32(),
        "source_file": pa.string(),
    }
    schema = pa.schema(metadata_fields | dict.fromkeys(export.columns, pa.string()))
    return pa.Table.from_pylist(rows, schema)


def _make_outline_table(rng, num_rows):
    row_numbers = [*map(str, range(40)), "7.0", "9" * 20]
    rows = [
        {
            "row_id": n,
            "row_num": _random_cell(rng, row_numbers),
            "label": _random_cell(rng, LABELS),
        }
        for n in range(num_rows)
    ]
    schema = pa.schema(
        {"row_id": pa.int64(), "row_num": pa.string(), "label": pa.string()}
    )
    return pa.Table.from_pylist(rows, schema)


def _make_drop_files_table(rng, num_rows):
    stems = [
        "ДОГОВОРЫ",
        "ball",
        "Критерии",
        "plan",
        "копия plan",
        "old/dogovor",
        "~$Договоры",
    ]
    rows = [
        {
            "file_id": n,
            "feed": rng.choice(["bak", "mag"]),
            "folder": rng.choice(["north", "south"]),
            "file_name": f"{rng.choice(stems)} {n}{rng.choice(['.csv', '.xlsx', '.xls', '.CSV'])}",
            "modified_at": datetime(2025, 7, rng.randint(1, 3), tzinfo=UTC),
            "content": b"",
        }
        for n in range(num_rows)
    ]
    string_fields = dict.fromkeys(["feed", "folder", "file_name"], pa.string())
    other_fields = {"modified_at": pa.timestamp("us", "UTC"), "content": pa.binary()}
    return pa.Table.from_pylist(
        rows, pa.schema({"file_id": pa.int64()} | string_fields | other_fields)
    )


def write_messy_season(output_dir, seed, num_rows=300):
    """Write all of a season's tables as Parquet, with `num_rows` base rows per export."""
    rng = random.Random(seed)
    tables = {
        export.name: _make_export_table(rng, export, num_rows) for export in EXPORTS
    }
    tables["report_outline"] = _make_outline_table(rng, num_rows // 6)
    tables["drop_files"] = _make_drop_files_table(rng, num_rows // 3)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
