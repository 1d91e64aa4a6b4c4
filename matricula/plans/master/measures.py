"""Master report measures shared by the batch, backfill and streaming pipelines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.functions.program_names import match_key
from matricula.functions.text import contains_ignore_case, sql_literal

# Values from the contract system: the signed state, the unpaid status, and the payment methods
# that are reported separately (education loan and maternity capital).
IS_SIGNED = "is_active = 2"
UNPAID_STATUS = "Не оплачен"
_LOAN = "Кредит"
_MATERNITY_CAPITAL = "Материнский капитал"

IS_PAID = f"payment_status != {sql_literal(UNPAID_STATUS)}"
IS_NOT_DELETED = "deletion_mark IS NOT TRUE"

CONTRACT_FLAGS = {
    "signed": IS_SIGNED,
    "paid": IS_PAID,
    "with_loan": f"{IS_SIGNED} AND {contains_ignore_case('payment_method', _LOAN)}",
    "with_maternity_capital": (
        f"{IS_SIGNED} AND {contains_ignore_case('payment_method', _MATERNITY_CAPITAL)}"
    ),
}


def select_contract_flags(contracts: DataFrame, *columns: str) -> DataFrame:
    """Select the program's `match_key`, a 0/1 column per flag and `columns` from typed contracts."""
    flags = [
        f"if({condition}, 1, 0) AS {name}" for name, condition in CONTRACT_FLAGS.items()
    ]
    return contracts.selectExpr(
        f"{match_key('specialization')} AS match_key", *flags, *columns
    )


def money_or_zero(amount: str) -> str:
    """Return a SQL expression that casts `amount` to DECIMAL(38, 4), treating null as 0."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(38, 4))"


def sum_amount(amount: str) -> Column:
    """Sum `amount`, treating nulls as 0."""
    return F.expr(f"sum({money_or_zero(amount)})")
