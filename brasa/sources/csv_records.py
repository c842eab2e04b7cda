"""Splitting one CSV file into its records in parallel, though quoted fields may span lines.

Whether a block of the file begins inside a quoted field depends on all before it.  So a first pass finds, for
each block, how it ends if it begins inside a field and if not; from these few values follows how each begins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A line whose last field opens with a quote and doesn't close; quotes count only where a field begins.
_LEFT_OPEN = re.compile(r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\Z')


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after the line, if one is (or isn't) open before it."""
    return bool(_LEFT_OPEN.match('"' + line if inside else line))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """The lines of each batch, apart by the block of the file that they stand in."""
    for batch in batches:
        runs = pc.run_end_encode(batch.column("block")) if batch.num_rows else None
        start = 0
        for end, block in zip(runs.run_ends.to_pylist(), runs.values.to_pylist(), strict=True) if runs else ():
            yield block, batch.column("line").slice(start, end - start)
            start = end


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ends: dict[int, tuple[bool, bool]] = {}
    for block, lines in _blocks(batches):
        outside, inside = ends.get(block, (False, True))
        for line in lines.filter(pc.match_substring(lines, '"')).to_pylist():
            outside, inside = ends_inside(line, outside), ends_inside(line, inside)
        ends[block] = outside, inside
    yield pa.RecordBatch.from_arrays([pa.array([*ends], pa.int64()), *(pa.array([e[i] for e in ends.values()], pa.bool_()) for i in (0, 1))], names=["block", "outside", "inside"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file, the header among them, as text: `record` and whether it is at the `top`.

    Lines end with LF or CRLF, fields are separated by commas, and quotes in quoted fields are doubled.
    Records that reach over a block's end are put together again; there is one at most for each block.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.expr("make_valid_utf8(value)").alias("line"), F.col("_metadata.file_block_start").alias("block"))
    begins, open_ = {}, False
    for row in sorted(lines.mapInArrow(_ends, "block long, outside boolean, inside boolean").collect()):
        begins[row["block"]] = open_
        open_ = row["inside"] if open_ else row["outside"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(records: pa.Array | list[str], block: int, part: int | None, top: bool = False) -> pa.RecordBatch:
            n = len(records)
            column = records if isinstance(records, pa.Array) else pa.array(records, pa.string())
            first = [top and i == 0 for i in range(n)]
            return pa.RecordBatch.from_arrays([column, pa.array(first, pa.bool_()), pa.repeat(pa.scalar(block, pa.int64()), n), pa.repeat(pa.scalar(part, pa.int32()), n)], names=["record", "top", "block", "part"])

        now, held, open_, head = None, [], False, False
        for block, lines in _blocks(batches):
            top = block == 0 and now != 0
            if block != now:
                if held:
                    yield rows(["\n".join(held)], now, 0 if head else 1)
                now, held, open_ = block, [], begins[block]
                head = open_
            if not open_ and not pc.any(pc.match_substring(lines, '"')).as_py():
                yield rows(lines, block, None, top)
                continue
            whole = []
            for line in lines.to_pylist():
                held.append(line)
                if '"' in line:
                    open_ = ends_inside(line, open_)
                if not open_:
                    if head:
                        yield rows(["\n".join(held)], block, 0)
                    else:
                        whole.append("\n".join(held))
                    held, head = [], False
            yield rows(whole, block, None, top)
        if held:
            yield rows(["\n".join(held)], now, 0 if head else 1)

    found = lines.mapInArrow(join, "record string, top boolean, block long, part int")
    if not any(begins.values()) and not open_:
        return found.select("record", "top")
    # A record's first part is the end of a block, the others are the beginnings of those after it.
    parts = found.where("part is not null").withColumn("nth", F.sum("part").over(Window.orderBy("block", "part")))
    joined = parts.groupBy("nth").agg(F.sort_array(F.collect_list(F.struct("block", "record"))).alias("parts"), F.min("block").alias("block"))
    return found.where("part is null").select("record", "top").unionByName(joined.select(F.array_join("parts.record", "\n").alias("record"), F.lit(False).alias("top")))
