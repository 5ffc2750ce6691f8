"""Consecutive row numbering across files whose line numbers may have gaps.

Each file is split into *slices*. A line's row number is the count of lines in earlier slices plus
its rank within its slice, which is the inclusive prefix popcount of the slice's bitmap. The bitmap
consists of 64-bit *words*, run-length encoded into *runs*. Each *block* of 64 words has an extra
word marking where its runs start, so a rank lookup takes two popcounts.

Tasks shuffle words rather than lines. Only one count per slice is sorted globally, and a slice's
index row has a bounded size regardless of how many lines are missing. Slices without gaps need no
bitmap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.session import materialize

# Log2 of the number of lines per word, block and slice. A slice is about one input split.
WORD_BITS, BLOCK_BITS, SLICE_BITS = 6, 12, 18
FILE_KEYS = ["table_name", "file_name"]
SLICE_KEYS = [*FILE_KEYS, "slice"]


def with_positions(lines: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of each ``table_name`` from 1, ordered by ``file_name`` and ``line_no``."""
    line_no = F.col("line_no")
    word_idx = F.shiftright(line_no, WORD_BITS)
    block = F.col("bitmap")[F.shiftright(line_no, BLOCK_BITS)]
    run = block["runs"][_prefix_bit_count(block["starts"], word_idx) - 1]
    bitmap_rank = (
        run["lead"]
        + F.shiftleft(word_idx, WORD_BITS)
        + _prefix_bit_count(run["bits"], line_no)
    )
    rank = F.when(F.isnull("bitmap"), line_no - F.col("first_line") + 1).otherwise(
        bitmap_rank
    )
    index = materialize(build_slice_index(lines))
    joined = lines.withColumn("slice", F.shiftright(line_no, SLICE_BITS)).join(
        index, SLICE_KEYS, "left"
    )
    numbered = joined.withColumn(output_col, F.col("lines_before") + rank)
    return numbered.drop(*index.drop(*FILE_KEYS).columns)


def build_slice_index(lines: DataFrame) -> DataFrame:
    """Return one row per slice with its ``first_line``, ``bitmap`` and ``lines_before`` offset."""
    word_idx = F.shiftright("line_no", WORD_BITS).alias("word")
    words = (
        lines.groupBy(*FILE_KEYS, word_idx)
        .agg(F.bit_or(_bit_mask(F.col("line_no"))), F.min("line_no"), F.max("line_no"))
        .toDF(*FILE_KEYS, "word", "bits", "first_line", "last_line")
        .withColumn("lines", F.bit_count("bits"))
        .withColumn("slice", F.shiftright("word", SLICE_BITS - WORD_BITS))
    )
    count = F.sum("lines")
    window = Window.partitionBy("table_name").orderBy("file_name", "slice")
    offsets = words.groupBy(*SLICE_KEYS).agg(
        (F.sum(count).over(window) - count).alias("lines_before")
    )
    return _build_bitmaps(words).join(offsets, SLICE_KEYS)


def _build_bitmaps(words: DataFrame) -> DataFrame:
    """Build each slice's run-length encoded bitmap, or null if the slice has no gaps.

    A run's ``lead`` is the count of the slice's lines before a word, minus the word's bit offset.
    """
    slice_window = Window.partitionBy(*SLICE_KEYS).orderBy("word")
    lead = (
        F.sum("lines").over(slice_window)
        - F.col("lines")
        - F.shiftleft("word", WORD_BITS)
    )
    run_key = F.struct("block", "bits", "lead")
    starts_run = F.col("starts_run")
    line_stats = F.sum("lines"), F.min("first_line"), F.max("last_line")
    blocks = (
        words.withColumns(
            {"block": F.shiftright("word", BLOCK_BITS - WORD_BITS), "lead": lead}
        )
        .withColumn(
            "starts_run", ~run_key.eqNullSafe(F.lag(run_key).over(slice_window))
        )
        .groupBy(*SLICE_KEYS, "block")
        .agg(
            F.bit_or(F.when(starts_run, _bit_mask(F.col("word")))),
            F.sort_array(
                F.collect_list(F.when(starts_run, F.struct("word", "bits", "lead")))
            ),
            *line_stats,
        )
        .toDF(
            *SLICE_KEYS, "block", "starts", "runs", "lines", "first_line", "last_line"
        )
    )
    count, first, last = line_stats
    bitmap = F.map_from_entries(
        F.collect_list(F.struct("block", F.struct("starts", "runs")))
    )
    return blocks.groupBy(*SLICE_KEYS).agg(
        first.alias("first_line"), F.when(count <= last - first, bitmap).alias("bitmap")
    )


def _bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` (modulo 64) set."""
    return _shift_left(F.lit(1).cast("bigint"), position)


def _prefix_bit_count(word: Column, position: Column) -> Column:
    """Count the set bits of ``word`` from bit 0 through ``position`` (modulo 64), inclusive."""
    return F.bit_count(_shift_left(word, F.bitwise_not(position)))


def _shift_left(word: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", word, num_bits.bitwiseAND(63).cast("int"))
