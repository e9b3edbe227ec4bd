"""Parallel reader that splits JSON objects of any size and layout into parts Spark can parse.

Files are read in blocks, ignoring line boundaries. Cumulative quote and bracket counts determine
whether each block starts inside a string, and at what nesting depth. A block that starts inside
the value of a top-level field splits that value between two entries, and each side is completed
to form a standalone object:

    {"a": 1, "list": [[1], [2], [3]], "b": 2}
    {"a": 1, "list": [[1]]}   {"list": [[2], [3]]}   {"": [], "b": 2}

A document is valid if all its parts are valid. Individual entries and flat lists are never split.
"""

import re
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartcast.errors import InputError
from cartcast.operators.skew import (
    Lookup,
    RunningAggregate,
    with_file_lookup,
    with_running_aggregates,
)
from cartcast.scratch import materialize

# Pickle this module's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate size of one part.
BLOCK_BYTES = 2**17

_BLOCK_ID_COLUMNS = ("file", "split", "number")
_DEPTH_DELTA_EXPR = "if(quotes_before % 2 = 0, rise, rise_if_in_string)"

# Readers load a whole row group into memory. Indented text compresses so well that only a row
# count limit can bound its size.
LARGE_ROW_OPTIONS = {
    "parquet.block.row.count.limit": "32",
    "parquet.enable.dictionary": "false",
}

_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
_NEXT_ENTRY_PATTERN = re.compile(rb",\s*[^\s\]}]")


def read_json_parts(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``doc_text`` of each ``part`` of each document, with parts numbered in read order.

    ``doc_id`` is the number of a document's first part. If ``continues`` is true, the part contains
    only additional entries of the previous part's last field. Files may be compressed and may
    contain any number of documents. Raises ``InputError`` on unbalanced brackets or quotes.
    """
    pieces = spark.read.text(path, lineSep="]").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "binary(value) AS text",
    )
    block_id_schema = "file string, split long, number int"
    block_schema = (
        f"{block_id_schema}, quotes int, rise int, rise_if_in_string int, text binary"
    )
    assembled = _map_in_arrow(
        pieces, partial(_assemble_blocks, BLOCK_BYTES), block_schema
    )
    blocks = materialize(assembled, **LARGE_ROW_OPTIONS)
    blocks_with_nesting = with_file_lookup(
        blocks, Lookup(_compute_block_nesting(blocks.drop("text")), _BLOCK_ID_COLUMNS)
    )

    latest_starts_schema = f"{block_id_schema}, start long, last_doc long, last_part long, last_opening binary"
    block_context = with_running_aggregates(
        materialize(
            _map_in_arrow(
                blocks_with_nesting, _find_latest_starts, latest_starts_schema
            )
        ),
        ["start"],
        [
            RunningAggregate("doc_id", ("file",), "max", "last_doc"),
            RunningAggregate("part", ("file",), "max", "last_part"),
            RunningAggregate(
                "field",
                ("file",),
                "max",
                "nvl2(last_opening, (start, last_opening), NULL)",
            ),
        ],
    ).selectExpr(*_BLOCK_ID_COLUMNS, "doc_id", "part", "field.last_opening AS opening")

    fragment_schema = (
        "doc_id long, part long, continues boolean, start long, text binary"
    )
    sorted_text_expr = (
        "sort_array(collect_list(struct(start, string(text) AS text))).text"
    )
    return (
        _map_in_arrow(
            with_file_lookup(
                blocks_with_nesting, Lookup(block_context, _BLOCK_ID_COLUMNS)
            ),
            _split_into_fragments,
            fragment_schema,
        )
        .groupBy("doc_id", "part")
        .agg(
            F.expr("max(continues) AS continues"),
            F.expr(f"array_join({sorted_text_expr}, '') doc_text"),
        )
        .where(F.col("doc_text").rlike(r"\S"))
    )


def _compute_block_nesting(blocks: DataFrame) -> DataFrame:
    """Return each block's initial ``depth`` and ``in_string`` state, and its ``start`` position."""
    running_counts = with_running_aggregates(
        blocks,
        _BLOCK_ID_COLUMNS,
        [
            RunningAggregate("quotes_before", ("file",), "sum", "quotes"),
            RunningAggregate("earlier", (), "sum", "1"),
        ],
    )
    depth_deltas = materialize(
        running_counts.withColumn("rise", F.expr(_DEPTH_DELTA_EXPR))
    )
    file_end_states = depth_deltas.groupBy("file").agg(
        F.expr("sum(rise) != 0 OR sum(quotes) % 2 = 1 AS is_open")
    )
    if unbalanced := file_end_states.where("is_open").first():
        raise InputError(f"{unbalanced.file} is refused: bad_json")
    return with_running_aggregates(
        depth_deltas,
        _BLOCK_ID_COLUMNS,
        [RunningAggregate("depth", ("file",), "sum", "rise")],
    ).selectExpr(
        *_BLOCK_ID_COLUMNS,
        "depth",
        "quotes_before % 2 AS in_string",
        "shiftleft(earlier, 31) AS start",
    )


def _map_in_arrow(
    rows: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[list[tuple]]],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in transform(
            row for batch in batches for row in batch.to_pylist()
        ):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return rows.mapInArrow(map_batches, schema)


def _assemble_blocks(size: int, pieces: Iterator[dict]) -> Iterator[list[tuple]]:
    """Concatenate pieces into blocks, restoring the ``]`` before all but a file's first piece."""

    def summarize_block(text: bytearray) -> tuple:
        _, chars, depths = _scan_structural_chars(text, 0, 0)
        depth_deltas = (
            int(x[-1]) if len(x) else 0
            for x in (depths, _scan_structural_chars(text, 1, 0)[2])
        )
        return int((chars == b'"').sum()), *depth_deltas, bytes(text)

    for (file, split), split_pieces in groupby(
        pieces, lambda piece: (piece["file"], piece["split"])
    ):
        text, block_number = (
            bytearray(b"]" * (split > 0) + next(split_pieces)["text"]),
            0,
        )
        for piece in split_pieces:
            if len(text) >= size:
                yield [(file, split, block_number, *summarize_block(text))]
                text, block_number = bytearray(), block_number + 1
            text += b"]" + piece["text"]
        yield [(file, split, block_number, *summarize_block(text))]


def _scan_structural_chars(
    text: bytes, in_string: int, depth: int
) -> tuple[np.ndarray, ...]:
    """Find all quotes, and the brackets and commas outside strings.

    Returns their positions, the characters themselves, and the nesting depth after each.
    """
    data = np.frombuffer(_ESCAPE_PATTERN.sub(b"__", text), np.uint8)
    positions = np.flatnonzero(np.isin(data, list(b'"[]{},')))
    is_quote = data[positions] == ord('"')
    positions = positions[is_quote | (is_quote.cumsum() % 2 == in_string)]
    chars = data[positions]
    depth_deltas = np.isin(chars, list(b"[{")).astype(int) - np.isin(chars, list(b"]}"))
    return positions, chars.view("S1"), depth + depth_deltas.cumsum()


def _find_split_points(block: dict) -> tuple[list[tuple[int, str]], bytes | None]:
    """Return a block's (position, kind) split points and the text opening its last top-level value."""
    text, split_points = block["text"], []
    positions, chars, depths = _scan_structural_chars(
        text, block["in_string"], block["depth"]
    )
    if block["depth"] >= 2:
        in_first_value = np.minimum.accumulate(depths) >= 2
        commas = positions[in_first_value & (chars == b",") & (depths == 2)][
            :1
        ].tolist()
        split_points += [
            (pos, "entries") for pos in commas if _NEXT_ENTRY_PATTERN.match(text, pos)
        ]
        split_points += [
            (pos + 1, "fields") for pos in positions[~in_first_value][:1].tolist()
        ]
    is_open_bracket = np.diff(depths, prepend=block["depth"]) > 0
    doc_starts = set(positions[is_open_bracket & (depths == 1)].tolist())
    if block["split"] == block["number"] == 0:
        doc_starts.add(0)
    split_points += [(pos, "document") for pos in sorted(doc_starts)]

    for value_start in positions[is_open_bracket & (depths == 2)][-1:]:
        quotes = positions[(chars == b'"') & (positions < value_start)]
        field_name = text[quotes[-2] : quotes[-1] + 1] if len(quotes) > 1 else b'""'
        return split_points, field_name + b":" + text[value_start : value_start + 1]
    return split_points, None


def _find_latest_starts(blocks: Iterator[dict]) -> Iterator[list[tuple]]:
    for block in blocks:
        (split_points, opening), start = _find_split_points(block), block["start"]
        last_doc = max(
            (start + pos for pos, kind in split_points if kind == "document"),
            default=None,
        )
        last_part = start + split_points[-1][0] if split_points else None
        yield [
            (*map(block.get, _BLOCK_ID_COLUMNS), start, last_doc, last_part, opening)
        ]


def _split_into_fragments(blocks: Iterator[dict]) -> Iterator[list[tuple]]:
    for block in blocks:
        text = block["text"]
        start = block["start"]
        opening = block["opening"] or b""
        delimiters = {
            "entries": (b"]}" if opening.endswith(b"[") else b"}}", b"{" + opening),
            "fields": (b"}", b'{"":[]'),
            "document": (b"", b""),
        }
        doc_id = block["doc_id"]
        part = block["part"]
        continues = False
        fragments, prefix, cursor = [], b"", 0
        for pos, kind in _find_split_points(block)[0]:
            fragments.append(
                (
                    doc_id,
                    part,
                    continues,
                    start,
                    prefix + text[cursor:pos] + delimiters[kind][0],
                )
            )
            part, continues = start + pos, kind == "entries"
            prefix = delimiters[kind][1]
            cursor = pos + continues
            doc_id = part if kind == "document" else doc_id
        yield [*fragments, (doc_id, part, continues, start, prefix + text[cursor:])]
