"""Decoding messages by a table of layouts, so that a new type or a changed format is a new row.

A layout has type_code, msg_type, first_day and last_day (NULL: no limit),
minimum (payload bytes) and fields, an array of (name, kind, offset). Kinds
are u8, u32, i64, text4 and text8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthfeed.functions import binary
from depthfeed.functions.layouts import LAYOUTS, MIN_PAYLOAD, TYPE_NAMES

LAYOUT_DDL = (
    "type_code smallint, msg_type string, first_day string, last_day string, minimum int, "
    "fields array<struct<name: string, kind: string, offset: int>>"
)
#: How the fields of the message table are stored. Prices are whole numbers, labels single bytes.
STORED = {"u8": "u8", "u32": "u32", "i64": "i64", "px": "i64", "text4": "text4", "text8": "text8", "enum": "u8", "enum_opt": "u8"}
WIDTHS = {"u8": 1, "u32": 4, "i64": 8, "text4": 4, "text8": 8}

_NOTICE = [("code", "u8", 0), ("timestamp", "i64", 1), ("symbol", "text8", 9)]
#: Notices got a detail byte in February 2024.
NOTICE_LAYOUTS = [
    (0x7A, "notice", None, "2024-02-14", 17, _NOTICE),
    (0x7A, "notice", "2024-02-15", None, 18, [*_NOTICE, ("detail", "u8", 17)]),
]


def layout_table(spark: SparkSession, further: list[tuple] = NOTICE_LAYOUTS) -> DataFrame:
    """The layouts of the thirteen types of the message table, valid always, and ``further`` ones."""
    known = [
        (code, TYPE_NAMES[code], None, None, MIN_PAYLOAD[code], [(f.column, STORED[f.kind], f.offset) for f in fields if f.kind in STORED])
        for code, fields in LAYOUTS.items()
    ]
    table = spark.createDataFrame(known + list(further), LAYOUT_DDL)
    return table.withColumns({day: F.col(day).cast("date") for day in ("first_day", "last_day")})


def _value(payload: Column, kind: Column, offset: Column) -> Column:
    read = {"u8": binary.u8_at, "u32": binary.u32_at, "i64": binary.i64_at}
    text = lambda width: binary.trimmed_text(payload.substr(offset + 1, F.lit(width)))
    value = F.when(kind == "text4", text(4)).when(kind == "text8", text(8))
    for name, number in read.items():
        value = value.when(kind == name, number(payload, offset).cast("string"))
    return value


def decode_by_layout(raw: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every message that has a layout on its day and the layout's length, with its fields by ascending offset.

    Result: trade_date, source_file, block_no, msg_no, type_code, msg_type,
    fields (name and value as text). Fields that reach past the payload's end
    are left out. A layout table is small; it is joined by type.
    """
    width = lambda kind: F.element_at(F.create_map(*[F.lit(x) for pair in WIDTHS.items() for x in pair]), kind)
    ordered = F.sort_array(F.transform("fields", lambda f: F.struct(f["offset"], (f["offset"] + width(f["kind"])).alias("end"), f["name"], f["kind"])))
    dated = layouts.select("type_code", "msg_type", "first_day", "last_day", "minimum", ordered.alias("layout"))
    day = F.col("trade_date")
    valid = (F.col("first_day").isNull() | (day >= F.col("first_day"))) & (F.col("last_day").isNull() | (day <= F.col("last_day")))
    found = raw.join(dated, "type_code").where(valid & (F.col("payload_length") >= F.col("minimum")))
    present = F.filter("layout", lambda f: f["end"] <= F.length("payload"))
    fields = F.transform(present, lambda f: F.struct(f["name"].alias("name"), _value(F.col("payload"), f["kind"], f["offset"]).alias("value")))
    return found.select("trade_date", F.col("path").alias("source_file"), "block_no", "msg_no", "type_code", "msg_type", fields.alias("fields"))
