"""Extract tape data that is not included in the tables decoded during a load."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewell.formats import p5, wells
from tapewell.formats.layout import SEGMENT_KEY, Segment, TapeFormat
from tapewell.functions.dates import date_from_digits
from tapewell.operators.graphs import resolve_pointer_chains
from tapewell.operators.hierarchy import open_ordinal, segment_tree, with_parent_records
from tapewell.operators.joins import splittable_join
from tapewell.operators.records import (
    has_segment_key,
    segment_name,
    filter_complete_records,
)
from tapewell.operators.segments import decode_segment
from tapewell.sources.scratch import stage

EARLIEST_ORGANIZATION_YEAR = 1800
UNSET_API_NUMBERS = ("0" * 8, " " * 8)


def organization_details(p5_tape: DataFrame) -> DataFrame:
    """Decode organization records with their type, mailing city, and creation and inactivation dates."""
    date_columns = ("date_built", "date_inactive")
    parsed_dates = {
        name: date_from_digits(F.col(name), EARLIEST_ORGANIZATION_YEAR)
        for name in date_columns
    }
    return (
        decode_segment(p5_tape, p5.P5, p5.ORGANIZATION_DETAILS)
        .withColumns(parsed_dates)
        .drop("p5_status")
    )


def minor_segments(tape: DataFrame, tape_format: TapeFormat) -> DataFrame:
    """Decode the records of all known segments that have no table, with their position in the tape hierarchy.

    Fields with the same name share a column, which is null for layouts without that field. A record that does
    not match its `layout` is preserved undecoded: its fields are null, and `remainder_hex` holds all bytes
    between the segment key and the trailing filler.
    """
    keys_by_layouts = defaultdict(list)
    for segment in tape_format.segments:
        if segment.layouts:
            keys_by_layouts[segment.layouts].append(segment.key)
    match_exprs = []
    fallback_exprs = []
    field_exprs = defaultdict(dict)
    for layouts, keys in keys_by_layouts.items():
        match_exprs.append(
            F.when(
                has_segment_key(keys),
                first_matching_layout(tape_format.segment(keys[0])),
            )
        )
        fallback_exprs.append(F.when(has_segment_key(keys), layouts[-1].name))
        for layout in layouts:
            for field in layout.fields:
                field_exprs[field.name][layout] = F.when(
                    F.col("fitting") == layout.name, field.read()
                )

    remainder = F.regexp_replace(
        F.hex(F.substr("record", F.lit(SEGMENT_KEY.end + 1))), r"(40)+\z", ""
    )
    columns = {
        "segment_name": segment_name(tape_format),
        "layout": F.coalesce("fitting", *fallback_exprs),
        "fits_layout": F.isnotnull("fitting"),
        "remainder_hex": F.when(F.isnull("fitting"), remainder),
    } | {
        name: F.coalesce(*exprs_by_layout.values())
        for name, exprs_by_layout in field_exprs.items()
    }
    records = segment_tree(tape, tape_format).filter(
        has_segment_key(key for keys in keys_by_layouts.values() for key in keys)
    )
    return (
        records.withColumn("fitting", F.coalesce(*match_exprs))
        .withColumns(columns)
        .drop("record", "fitting")
    )


def first_matching_layout(segment: Segment) -> Column:
    """Return the name of the minor segment's first layout that matches the record, or null if none matches."""
    return F.coalesce(
        *[F.when(layout.fits(), layout.name) for layout in segment.layouts]
    )


def well_record_inventory(wells_tape: DataFrame) -> DataFrame:
    """Count child records by type for each well bore record. Duplicate API numbers are counted separately."""
    records = filter_complete_records(wells_tape, wells.WELLS).withColumns(
        {
            "is_completion": has_segment_key([wells.COMPLETION.key]),
            "is_location": has_segment_key([wells.LOCATION.key]),
            "is_plugging": has_segment_key(wells.PLUGGING_KEYS),
        }
    )
    return (
        with_parent_records(records, wells.WELLS, [wells.WELL_BORE])
        .withColumnRenamed(open_ordinal(wells.WELL_BORE), "root_ordinal")
        .dropna(subset=["root_ordinal"])
        .groupBy("root_ordinal", "api_number")
        .agg(
            (F.count("*") - 1).alias("child_count"),
            F.count_if("is_completion").alias("completion_count"),
            F.count_if("is_location").alias("location_count"),
            F.count_if("is_plugging").alias("plugging_count"),
        )
    )


def resolved_api_numbers(wells_tape: DataFrame) -> DataFrame:
    """Resolve each superseded API number to the final number in its replacement chain.

    The `outcome` is 'resolved' if the final number is on the tape, 'missing' if it is not, and 'loop' if
    the chain contains a cycle. Duplicate API numbers are deduplicated by keeping the last record.
    """
    bores = decode_segment(wells_tape, wells.WELLS, wells.RENUMBERED_WELL_BORE)
    latest = bores.groupBy(F.col("api_number").alias("node")).agg(
        F.max_by("correct_api_number", "ordinal").alias("target")
    )
    latest = stage(latest, "well-numbers")
    final_targets = resolve_pointer_chains(
        latest.filter(~F.col("target").isin(*UNSET_API_NUMBERS, F.col("node")))
    )

    known_wells = latest.select(
        F.col("node").alias("target"), F.lit(True).alias("is_on_tape")
    )
    outcome = (
        F.when(F.isnull("target"), "loop")
        .when(F.col("is_on_tape"), "resolved")
        .otherwise("missing")
    )
    return splittable_join(final_targets, known_wells, ["target"], "left").select(
        F.col("node").alias("api_number"),
        outcome.alias("outcome"),
        F.col("target").alias("final_api_number"),
        "hops",
    )
