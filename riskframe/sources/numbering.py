"""Assign row numbers by file name and position in the file, regardless of how files are split across tasks.

A task reads each split sequentially, so a row's position in its split is known during the scan. A distributed
running total over just one count per split then gives offsets, which are joined back to the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id

from riskframe.execution import fits_broadcast
from riskframe.operators.skew import with_running_totals
from riskframe.sources.storage import checkpoint

FILE, BLOCK, SERIAL = "_file", "_block", "_serial"
SPLIT_COLUMNS = (FILE, BLOCK)


def with_scan_position(scan: DataFrame) -> DataFrame:
    """Add `SPLIT_COLUMNS` to a file scan, plus a `SERIAL` ID that is consecutive within each split.

    The IDs depend on how splits are assigned to tasks, so materialise the result before reusing it.
    """
    return with_split(scan).withColumn(SERIAL, monotonically_increasing_id())


def with_split(scan: DataFrame) -> DataFrame:
    """Add `SPLIT_COLUMNS` (file path and block offset) to a batch or streaming file scan."""
    return scan.withColumns(
        {FILE: col("_metadata.file_path"), BLOCK: col("_metadata.file_block_start")}
    )


def with_row_numbers(
    df: DataFrame,
    name: str,
    split_cols: Sequence[str] = SPLIT_COLUMNS,
    serial_col: str = SERIAL,
    restart_at: Sequence[str] = (),
) -> DataFrame:
    """Add zero-based row numbers as `name`, ordered by `split_cols` then `serial_col`, per `restart_at` group.

    Gaps in `serial_col` within a split are preserved.
    """
    span = F.max(serial_col) - F.min(serial_col) + 1
    split_ranges = checkpoint(
        df.groupBy(*split_cols).agg(
            F.min(serial_col).alias("first"), span.alias("span")
        )
    )
    totals = with_running_totals(
        split_ranges, restart_at, list(map(col, split_cols)), ["span"]
    )
    offsets = totals.select(
        *split_cols, (col("span_so_far") - col("span") - col("first")).alias(name)
    )
    joined_df = df.join(
        broadcast(offsets) if fits_broadcast(split_ranges) else offsets,
        list(split_cols),
    )
    return joined_df.withColumn(name, col(name) + col(serial_col))
