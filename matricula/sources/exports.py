"""Schemas of the nine export types delivered by admissions offices, and of the report outline."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matricula.functions.text import quote_identifier

BACHELOR = "bak"
MASTER = "mag"

# In landed exports, these load metadata columns precede the string columns.
LOAD_METADATA_SCHEMA = "row_id bigint, load_date date, source_file string"
OUTLINE_SCHEMA = "row_id bigint, row_num string, label string"


@dataclass(frozen=True, eq=False)
class Export:
    """Schema definition for one export type. All of its columns are strings."""

    feed: str
    entity: str
    file_prefixes: tuple[str, ...]
    key: tuple[str, ...]
    # Ordered mapping of column name to source header, or None if the two are the same.
    headers: Mapping[str, str | None]
    # Manually maintained sheets contain blank spacer rows, which should not be quarantined.
    has_spacer_lines: bool = False

    @property
    def name(self) -> str:
        return f"{self.feed}_{self.entity}"

    @property
    def columns(self) -> list[str]:
        return list(self.headers)

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                LOAD_METADATA_SCHEMA,
                *(f"{quote_identifier(column)} string" for column in self.columns),
            ]
        )

    @property
    def has_key(self) -> str:
        """SQL predicate that checks that all natural key columns are non-null."""
        return (
            "("
            + " AND ".join(
                f"{quote_identifier(column)} IS NOT NULL" for column in self.key
            )
            + ")"
        )

    @property
    def column_by_header(self) -> dict[str, str]:
        """Map accepted headers to column names. Bachelor headers may use underscores for spaces."""
        mapping = {header: column for column, header in self.headers.items() if header}
        if self.feed == BACHELOR:
            mapping |= {
                header.replace(" ", "_"): column for header, column in mapping.items()
            }
        return mapping | {column: column for column in self.columns}

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all landed rows of this export from ``<data_dir>/<name>.parquet``."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")


def read_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained outline of the daily master report."""
    return spark.read.schema(OUTLINE_SCHEMA).parquet(
        f"{data_dir}/report_outline.parquet"
    )


# File name prefixes, natural keys and headers, exactly as the source systems write them. The
# misspelled and truncated headers match the source files.

BAK_APPLICATIONS = Export(
    BACHELOR,
    "applications",
    file_prefixes=("заявлени", "application"),
    key=("id",),
    headers={
        "id": None,
        "city": None,
        "full_name": None,
        "code_applicant": None,
        "priority": None,
        "specialization": None,
        "program": None,
        "reg_number": "Регистрационный номер",
        "uniq_code": "Уникальный код поступающего",
        "sspvo_status": "Статус ССПВО",
    },
)

BAK_SCORES = Export(
    BACHELOR,
    "scores",
    file_prefixes=("балл", "ball"),
    key=("nomer",),
    headers={
        "nomer": "Номер",
        "full_name": None,
        "code_applicant": "code",
        "priority": None,
        "specialization": None,
        "program": "progpam",
        "city": None,
        "score_without_vi": "Без ВИ",
        "all_vi_passed": "Все ВИ пройдены",
        **{f"rank{n}": f"Ранг{n}" if n >= 5 else None for n in range(1, 14)},
    },
)

BAK_CONTRACTS = Export(
    BACHELOR,
    "contracts",
    file_prefixes=("договор", "dogovor"),
    key=("dogovor",),
    headers={
        "dogovor": None,
        "contract_date": None,
        "full_name": None,
        "code_applicant": None,
        "uniq_code": "Уникальный код поступающего",
        "city": None,
        "payment_status": None,
        "name_parent": None,
        "number_parent": None,
        "specialization": None,
        "id_application": "id",
        "program": None,
        "priority": None,
        "admission_plan": None,
        "bvi": "BVI",
        "ege": "EGE",
        "individual_achievements": "Individual_achievements",
        "total": None,
    },
)

BAK_CRITERIA = Export(
    BACHELOR,
    "criteria",
    file_prefixes=("критери", "kriterii"),
    key=("scep",),
    headers={
        "scep": "сцеп",
        "direction": "Направление подготовки",
        "program_name": "Образовательная программа",
        "criteria_value": "Критерий",
    },
    has_spacer_lines=True,
)

MAG_CONTRACTS = Export(
    MASTER,
    "contracts",
    file_prefixes=("договор", "dogovor"),
    key=("contract_code",),
    headers={
        "contract_code": "Код",
        "has_files": "Есть файлы",
        "is_active": "Активен",
        "contract_index": "Индекс способа заключения договор",
        "has_errors": "Есть ошибки заполнения",
        "applicant_code": "Регистрационный номер",
        "payment_status": "Статус оплаты",
        "applicant_name": "Абитуриент",
        "contract_date": "Дата заключения",
        "source": "Источник",
        "city": "Филиал",
        "specialization": "Конкурсная группа",
        "faculty": "Факультет",
        "program_name": "Образовательная программа",
        "application_text": "Заявление",
        "submission_type": "Заявка",
        "payment_method": "Вид оплаты",
        "party_count": "Количество сторон",
        "customer_type": "Тип заказчика",
        "ip_status": "Статус ИП",
        "start_date": "Дата начала",
        "end_date": "Дата окончания",
        "comments": "Комментарий",
        "responsible": "Ответственный",
        "discount_percent": "Процент скидки (первый семестр)",
        "link": "Ссылка",
        "semester_cost": "Стоимость первого семестра (с учет",
        "total_sum": "Сумма",
        "customer_name": "ФИО заказчика",
        "customer_email": "E-mail (физ. лицо)",
        "email": "Email",
    },
)

MAG_SCHEDULES = Export(
    MASTER,
    "schedules",
    file_prefixes=("граф", "grafic"),
    key=("schedule_code",),
    headers={
        "schedule_code": "Код",
        "owner": "Владелец",
        "semester_cost": "Стоимость первого семестра (с учет",
        "applicant_name": "Абитуриент",
        "applicant_code": "Регистрационный номер",
        "discount_text": "Скидка",
        "discount_value": "Значение скидки",
        "payment_status": "Статус оплаты",
        "reg_number": "Рег. номер",
        "discount_percent": "Процент скидки (первый семестр)",
    },
)

MAG_PAYMENTS = Export(
    MASTER,
    "payments",
    file_prefixes=("квитанц", "kvitanc"),
    key=("payment_id",),
    headers={
        "payment_id": "Номер",
        "deletion_mark": "Пометка удаления",
        "payment_date_upload": "Дата",
        "payment_amount": "Сумма",
        "contract_code_ref": "Договор",
        "payment_name": "Наименование для печати",
        "specialization_payment": "Специальность",
        "applicant_code": "Регистрационный номер",
        "has_security_payment": "Есть обеспечительный платеж",
        "applicant_name": "Абитуриент",
        "payment_date": "Дата платежа",
        "payment_comments": "Комментарий",
        "payment_type": "Тип оплаты",
        "payment_responsible": "Ответственный",
    },
)

MAG_CRITERIA = Export(
    MASTER,
    "criteria",
    file_prefixes=("крит", "crit"),
    key=("program_name", "criteria_id"),
    headers={"program_name": "Программа", "criteria_id": "Критерий"},
)

MAG_PLAN = Export(
    MASTER,
    "plan",
    file_prefixes=("план", "plan"),
    key=("program_name",),
    headers={
        "program_name": "Образовательная программа",
        "budget_seats": "Бюджетные места",
        "contract_seats": "по договорам",
    },
)

# Each feed's exports, in drop folder processing order.
EXPORTS_BY_FEED = {
    BACHELOR: (BAK_APPLICATIONS, BAK_SCORES, BAK_CONTRACTS, BAK_CRITERIA),
    MASTER: (MAG_CONTRACTS, MAG_SCHEDULES, MAG_PAYMENTS, MAG_CRITERIA, MAG_PLAN),
}
EXPORTS = EXPORTS_BY_FEED[BACHELOR] + EXPORTS_BY_FEED[MASTER]
