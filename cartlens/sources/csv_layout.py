"""Detect CSV record boundaries in parallel, without reading a whole file in a single task.

Spark cannot split multiline CSV files, because a task starting mid-file does not know whether it is inside quotes.
Here each task summarizes its split's effect on the quote state for both initial states, and the summaries are then
combined in order. This also detects unclosed quotes, where Spark would silently read the rest of the file as one value.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    when,
    zeroifnull,
)

from cartlens.functions.csv_text import ends_inside_quotes
from cartlens.operators.ranking import number_rows
from cartlens.sources.storage import materialize, write_intermediate

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1
_WHOLE_SPLIT = (1 << 63) - 1


@dataclass(frozen=True)
class CsvLayout:
    """The lines and input splits of a CSV file or directory.

    Attributes:
        splits: one row per split. Lines up to position ``carried_until`` continue a record from an earlier split.
        has_line_breaks: whether any field contains a line break.
        needs_cutting: whether a multiline read would process a large file in a single task, or convert CRLF inside
            fields to LF, as Spark does for files with CRLF line endings.
    """

    lines: DataFrame
    splits: DataFrame
    has_line_breaks: bool
    needs_cutting: bool

    @classmethod
    def scan(cls, spark: SparkSession, path: str) -> Self:
        """Detect the layout in a single pass.

        Raises:
            ValueError: if a file has an unclosed quote.
        """
        line = col("value")
        has_quote = col("value").contains('"')
        lines = spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            position_in_file().alias("place"),
            line,
            (has_quote & ends_inside_quotes(line)).alias("opens"),
            (~has_quote | ends_inside_quotes(concat(lit('"'), line))).alias(
                "stays_open"
            ),
        )
        splits = materialize(_propagate_quote_state(_summarize_splits(lines)))
        unclosed_quote_file, has_line_breaks, is_large_or_crlf = splits.agg(
            F.min(when(col("never_closed"), col("file"))),
            bool_or("has_line_breaks"),
            bool_or((col("start") > 0) | col("begins_with_crlf")),
        ).first()
        if unclosed_quote_file:
            raise ValueError(f"{unclosed_quote_file} ends inside quotes")
        return cls(
            lines,
            splits,
            bool(has_line_breaks),
            bool(has_line_breaks and is_large_or_crlf),
        )

    def cut_into_parts(self, header: str) -> str:
        """Write one part file per split, each with a header and LF line endings, and return the output directory."""
        numbered = number_rows(
            self.splits.withColumn("all", lit(0)), "all", ["file", "start"], "part"
        )
        prior_window = (
            Window.partitionBy("file")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_record = ~col("carried_until").eqNullSafe(_WHOLE_SPLIT)
        splits = numbered.withColumn(
            "carried_to", F.max(when(starts_record, col("part"))).over(prior_window)
        )
        line = col("value")
        opens = col("opens").cast("int")
        part_id = when(
            col("place") <= col("carried_until"), col("carried_to")
        ).otherwise(col("part"))
        headers = splits.filter("start > 0").select(
            "part", *map(lit, (-1, header, False, False))
        )
        parts_df = (
            self.lines.join(splits, ["file", "start"])
            .select(part_id.alias("part"), "place", line, "opens", "stays_open")
            .union(headers)
            .withColumn("part", col("part").cast("int"))
            .repartitionById(self.splits.count(), "part")
        )
        # Every part starts outside quotes, so the quote state can be computed independently within each part.
        part_window = (
            Window.partitionBy("part")
            .orderBy("place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        opens_before_reset = F.max(
            when(col("opens") == col("stays_open"), col("opened") - opens).otherwise(0)
        )
        ends_record = (col("opened") - opens_before_reset.over(part_window)) % 2 == 0
        text = when(
            ends_record & line.endswith("\r"), left(line, length(line) - 1)
        ).otherwise(line)
        return write_intermediate(
            parts_df.withColumn("opened", F.sum(opens).over(part_window)).select(text),
            "text",
        )


def position_in_file() -> Column:
    """Return a monotonically increasing row position within a scanned file.

    A split has fewer rows than bytes, so its byte offset plus the row index never overlaps the next split's range.
    """
    return col("_metadata.file_block_start") + monotonically_increasing_id().bitwiseAND(
        _ROW_IN_PARTITION_MASK
    )


def _propagate_quote_state(summaries: DataFrame) -> DataFrame:
    """Propagate the quote state across the splits of each file.

    Adds ``carried_until``, the end position of a record continued from an earlier split, and ``never_closed``, which
    flags a file's last split if it ends inside quotes.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    toggles = col("flips").cast("int")
    toggle_count = col("flipped")
    # Only toggles since the last state reset matter, so earlier ones are added again to cancel out modulo 2.
    offset = last(
        col("settled_inside").cast("int") + toggle_count - toggles, ignorenulls=True
    ).over(file_window)
    continuation_end = coalesce("first_close", lit(_WHOLE_SPLIT))
    return (
        summaries.withColumn("flipped", F.sum(toggles).over(file_window))
        .withColumn("ends_inside", (zeroifnull(offset) + toggle_count) % 2 == 1)
        .withColumn(
            "never_closed",
            col("ends_inside") & lead("start").over(file_window).isNull(),
        )
        .withColumn(
            "carried_until",
            when(lag("ends_inside").over(file_window), continuation_end),
        )
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Summarize each split's effect on the quote state.

    ``opens`` and ``stays_open`` indicate whether a line ends inside quotes when it starts outside or inside them,
    respectively. If they are equal, the line resets the state; ``settled_inside`` is the state after the last reset.
    Other lines preserve or toggle the state; ``flips`` is true if an odd number of toggles follows the last reset.
    ``first_close`` is the position of the line that would end a record continued from an earlier split.
    """
    line, position, opens, stays_open = map(
        col, ("value", "place", "opens", "stays_open")
    )
    reset_position = when(opens == stays_open, position)
    toggles = (
        size(
            F.filter(
                "flipping",
                lambda toggle_position: toggle_position > col("last_settling"),
            )
        )
        % 2
        == 1
    )
    return (
        lines.groupBy("file", "start")
        .agg(
            bool_or(opens | (line.contains('"') & line.rlike(r"\r(?!\z)"))).alias(
                "has_line_breaks"
            ),
            min_by(line.endswith("\r"), position).alias("begins_with_crlf"),
            F.min(when(~stays_open, position)).alias("first_close"),
            max_by(opens, reset_position).alias("settled_inside"),
            coalesce(F.max(reset_position), lit(-1)).alias("last_settling"),
            collect_list(when(opens & ~stays_open, position)).alias("flipping"),
        )
        .withColumn("flips", toggles)
        .drop("flipping", "last_settling")
    )
