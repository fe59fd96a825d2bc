"""Declared schemas of the smart-home tables and the default feature roles."""

from __future__ import annotations

from pyspark.sql import types as T

FRAMES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("home_id", T.LongType()),
        T.StructField("slot_start", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("room", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("light", T.IntegerType()),
        T.StructField("motion", T.IntegerType()),
        T.StructField("door", T.IntegerType()),
        T.StructField("firmware", T.StringType()),
        T.StructField("lux", T.DoubleType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("co2_ppm", T.IntegerType()),
        T.StructField("pred", T.IntegerType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("device_note", T.StringType()),
    ]
)

HOMES = T.StructType(
    [
        T.StructField("home_id", T.LongType()),
        T.StructField("region", T.IntegerType()),
        T.StructField("home_type", T.IntegerType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("installed_on", T.DateType()),
        T.StructField("plan", T.StringType()),
        T.StructField("timezone", T.StringType()),
    ]
)

LABELS = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("occupied", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

BOOKS = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("book_id", T.IntegerType()),
        T.StructField("pattern_no", T.IntegerType()),
        T.StructField("room", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("light", T.IntegerType()),
        T.StructField("motion", T.IntegerType()),
        T.StructField("door", T.IntegerType()),
        T.StructField("firmware", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]
)

SCHEMAS = {
    "room_frames": FRAMES,
    "homes": HOMES,
    "presence_labels": LABELS,
    "pattern_books": BOOKS,
}

# Categorical features of a frame, in their fixed order.
FEATURES = ["room", "mode", "light", "motion", "door", "firmware"]

# Frame columns that are never features: keys, times, raw readings, free
# text, and the model's own prediction and outcomes.
RESERVED = [
    "id",
    "home_id",
    "slot_start",
    "loaded_at",
    "lux",
    "temp_c",
    "co2_ppm",
    "device_note",
    "pred",
    "target",
    "fp",
    "fn",
    "p",
]

# Home attributes that can join the frame features.
HOME_FEATURES = ["region", "home_type"]

# Raw sensor readings that can be binned into features.
READINGS = ["lux", "temp_c", "co2_ppm"]
