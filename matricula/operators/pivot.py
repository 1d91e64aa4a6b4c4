"""Wide pivots over a fixed range of positions, held in a map column until the final projection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import quote_identifier


def pack_by_position(
    df: DataFrame,
    key: str,
    position_column: str,
    measures: Sequence[str],
    num_positions: int,
) -> DataFrame:
    """Return one row per key with `packed`, a map from position (1 to `num_positions`) to measures.

    When rows share a position, each measure takes its maximum independently. The map has at most
    `num_positions` entries and is much cheaper to shuffle than a column per position and measure.
    """
    cells = (
        df.filter(F.col(position_column).between(1, num_positions))
        .groupBy(key, position_column)
        .agg(
            F.struct(*(F.max(measure).alias(measure) for measure in measures)).alias(
                "cell"
            )
        )
    )
    packed = F.map_from_entries(F.collect_list(F.struct(position_column, "cell")))
    return cells.groupBy(key).agg(packed.alias("packed"))


def unpack_positions(
    df: DataFrame, prefixes: Mapping[str, str], num_positions: int
) -> DataFrame:
    """Expand `packed` into a ``<prefix><position>`` column for every position and measure."""
    positions = range(1, num_positions + 1)
    other_columns = [
        quote_identifier(column) for column in df.columns if column != "packed"
    ]
    cells = df.selectExpr(
        *other_columns, *(f"try_element_at(packed, {n}) AS _at{n}" for n in positions)
    )
    pivot_exprs = [
        f"_at{n}.{quote_identifier(m)} AS {prefix}{n}"
        for n in positions
        for m, prefix in prefixes.items()
    ]
    return cells.selectExpr(*other_columns, *pivot_exprs)
