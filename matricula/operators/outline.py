"""Hierarchical reports whose structure is implied by the order and level of their lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.operators.joins import lookup_join
from matricula.operators.running import with_running_counts
from matricula.scratch import materialize

TOTAL, FORM, DIRECTION, DETAIL = range(4)


def with_sections(lines: DataFrame) -> DataFrame:
    """Add `form_no`, `direction_no` and `row_no` to (row_id, row_num, label, level) lines.

    A section number is a running count of headings, shared by lines with the same `row_num`.
    `row_no` numbers only the printed lines, which are those with a label.
    """
    has_label = "trim(label) != ''"
    heading_conditions = {
        "form_no": f"level <= {FORM}",
        "direction_no": f"level <= {DIRECTION}",
    }
    numbered = with_running_counts(
        lines, ["row_num", "row_id"], heading_conditions | {"row_no": has_label}
    )
    sections = numbered.groupBy("row_num").agg(
        *(F.max(c).cast("int").alias(c) for c in heading_conditions)
    )
    return lookup_join(
        numbered.drop(*heading_conditions), sections, ["row_num"]
    ).select(
        *lines.columns,
        *heading_conditions,
        F.expr(f"if({has_label}, int(row_no), NULL) AS row_no"),
    )


def with_subtotals(lines: DataFrame, measures: Sequence[str], report: str) -> DataFrame:
    """Fill headings with the subtotal of their detail lines, and total lines with the grand total.

    The `report` column distinguishes reports that share one outline. Nulls become 0. Unlike
    `rollup`, this preserves empty sections and the position of every line.
    """
    lines = materialize(lines, "report-lines")
    is_detail = F.col("level") == DETAIL
    section_by_level = F.array(F.lit(0), "form_no", "direction_no")
    subtotals = (
        lines.filter(is_detail)
        .select(
            report, *measures, F.posexplode(section_by_level).alias("level", "_section")
        )
        .groupBy(report, "level", "_section")
        .agg(
            F.struct(*(F.sum(measure).alias(measure) for measure in measures)).alias(
                "_sums"
            )
        )
    )
    keyed_lines = lines.withColumn("_section", F.get(section_by_level, F.col("level")))
    measure_exprs = {
        m: F.when(is_detail, F.col(m)).otherwise(F.col("_sums")[m]) for m in measures
    }
    joined = lookup_join(keyed_lines, subtotals, [report, "level", "_section"])
    return joined.withColumns(
        {m: F.zeroifnull(measure_exprs[m]) for m in measures}
    ).select(*lines.columns)
