"""Audits of raw tapes: completeness, record contents and numeric decoding."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewell.formats.layout import (
    SEGMENT_KEY,
    Field,
    PackedDecimal,
    Segment,
    TapeFormat,
    Text,
    ZonedDecimal,
)
from tapewell.functions import codecs
from tapewell.functions.numbers import percentage, integer_divide
from tapewell.operators.hierarchy import segment_tree
from tapewell.operators.records import (
    has_segment_key,
    filter_segment_records,
    segment_name,
    filter_complete_records,
)
from tapewell.operators.relational import (
    literal_table,
    bottom_n_rows,
    global_aggregate,
    union_all,
)

UNKNOWN_SEGMENT = "UNKNOWN KEY"


def for_each_tape(
    tapes: Mapping[TapeFormat, DataFrame],
    plan: Callable[[DataFrame, TapeFormat], DataFrame],
) -> DataFrame:
    """Apply `plan` to each tape and union the results, with the tape name in a leading `tape` column."""
    return union_all(
        plan(tape, tape_format).select(F.lit(tape_format.tape_name).alias("tape"), "*")
        for tape_format, tape in tapes.items()
    )


def alignment(
    tape: DataFrame, tape_format: TapeFormat, stored_bytes: int | None = None
) -> DataFrame:
    """Return one row checking that the tape size is a multiple of the record length and all records were fully read.

    For flat files, `stored_bytes` gives a size independent of the scan. For tables, record lengths are summed.
    """
    record_length = tape_format.record_length
    totals = tape.agg(
        F.coalesce(F.lit(stored_bytes), F.sum(F.length("record")), F.lit(0)).alias(
            "total_bytes"
        ),
        F.count_if(F.length("record") == record_length).alias("whole_records"),
    )
    expected = integer_divide(F.col("total_bytes"), record_length)
    remainder = F.col("total_bytes") % record_length
    return totals.select(
        F.lit(record_length).alias("record_length"),
        "total_bytes",
        expected.alias("expected_records"),
        remainder.alias("remainder_bytes"),
        "whole_records",
        (remainder == 0).alias("is_aligned"),
        (F.col("whole_records") == expected).alias("is_complete"),
    )


def key_counts(tape: DataFrame, tape_format: TapeFormat) -> DataFrame:
    """Count complete records by segment key, with percentages and segment names.

    Keys are two bytes, so the result has at most 65,536 rows regardless of tape size.
    """
    return count_raw_keys(
        filter_complete_records(tape, tape_format).select(
            SEGMENT_KEY.raw().alias("raw_key")
        ),
        tape_format,
    )


def count_raw_keys(raw_keys: DataFrame, tape_format: TapeFormat) -> DataFrame:
    """Compute `key_counts` from a DataFrame that holds only each record's `raw_key`."""
    by_key = raw_keys.groupBy(F.col("raw_key").alias("record"))
    counts = by_key.agg(F.count("*").alias("record_count")).withColumn(
        "seg_key", SEGMENT_KEY.read()
    )
    name = segment_name(tape_format)
    return counts.withColumn(
        "total", global_aggregate(counts, F.sum("record_count"))
    ).select(
        "seg_key",
        "record_count",
        percentage(F.col("record_count"), F.col("total")).alias("pct"),
        name.isNotNull().alias("is_known"),
        F.coalesce(name, F.lit(UNKNOWN_SEGMENT)).alias("segment_name"),
    )


def head_sample(tape: DataFrame, tape_format: TapeFormat, size: int) -> DataFrame:
    """Return the first `size` complete records in tape order. Unlike a plain `limit`, this is deterministic."""
    sample = bottom_n_rows(filter_complete_records(tape, tape_format), "ordinal", size)
    return sample.select(
        "ordinal", SEGMENT_KEY.read(), F.hex("record").alias("record_hex")
    )


def text_dump(tape: DataFrame, tape_format: TapeFormat) -> DataFrame:
    """Decode complete records as text. Only trailing spaces are trimmed, so padding and re-encoding is lossless."""
    body = Text("body", SEGMENT_KEY.end, tape_format.record_length)
    return filter_complete_records(tape, tape_format).select(
        "ordinal", SEGMENT_KEY.read(), F.rtrim(body.read()).alias("body")
    )


def field_counts(
    tape: DataFrame, tape_format: TapeFormat, segment: Segment, field: Field
) -> DataFrame:
    """Return value counts for a field in a segment. The field does not have to be defined in the layout."""
    values = filter_segment_records(tape, tape_format, [segment.key]).select(
        field.read()
    )
    return values.groupBy(field.name).agg(F.count("*").alias("record_count"))


def packed_field_audit(tape: DataFrame, tape_format: TapeFormat) -> DataFrame:
    """Count blank, undecodable and negative values for each packed decimal field decoded during a load.

    A blank field silently decodes to 404040404, so blanks must be detected from the raw bytes.
    """
    field_specs = literal_table(
        tape.sparkSession,
        [
            (
                segment.key,
                segment.key.encode(codecs.CODE_PAGE),
                f.name,
                f.start + 1,
                codecs.SPACE * f.width,
            )
            for segment in tape_format.tables.values()
            for f in segment.fields
            if isinstance(f, PackedDecimal)
        ],
        "seg_key string, raw_key binary, field_name string, first_byte int, blank binary",
    )
    joined = filter_complete_records(tape, tape_format).join(
        F.broadcast(field_specs), SEGMENT_KEY.raw() == F.col("raw_key")
    )
    joined = joined.withColumn(
        "raw", F.substring("record", F.col("first_byte"), F.length("blank"))
    )
    is_blank = F.col("raw") == F.col("blank")
    value = F.when(~is_blank, codecs.decode_packed("raw"))
    values = joined.select(
        "seg_key", "field_name", is_blank.alias("is_blank"), value.alias("value")
    )

    # Add a placeholder row per field so that segments with no records still appear in the result.
    return (
        union_all([values, field_specs.select("seg_key", "field_name")])
        .groupBy("seg_key", "field_name")
        .agg(
            F.count("is_blank").alias("record_count"),
            F.count_if("is_blank").alias("blank_count"),
            F.count_if(~F.col("is_blank") & F.isnull("value")).alias(
                "undecodable_count"
            ),
            F.count_if(F.col("value") < 0).alias("negative_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("sum_value"),
        )
    )


def zoned_sign_audit(
    tape: DataFrame, tape_format: TapeFormat, segment: Segment
) -> DataFrame:
    """Profile a segment's zoned decimal fields by sign nibble, including the range of the stored values."""
    field_structs = [
        F.struct(
            F.lit(field.name).alias("field_name"),
            codecs.zoned_sign(field.raw_sql).alias("sign_nibble"),
            codecs.decode_zoned(field.raw_sql, field.scale).alias("value"),
        )
        for field in segment.fields
        if isinstance(field, ZonedDecimal)
    ]
    return (
        filter_segment_records(tape, tape_format, [segment.key])
        .select(F.inline(F.array(field_structs)))
        .groupBy("field_name", "sign_nibble")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.isnull("value")).alias("undecodable_count"),
            F.count_if(F.col("value") == 0).alias("zero_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def round_trip_audit(tape: DataFrame, tape_format: TapeFormat) -> DataFrame:
    """For each field decoded during a load, count the values whose bytes change in a decode/encode round trip.

    Mismatches show where decoding is lossy: uncommon sign nibbles, blanks decoded as numbers, invalid bytes
    decoded as null, and trimmed names. `first_changed_ordinal` identifies an example record.
    """

    def audit_segment(segment: Segment) -> DataFrame:
        # Unpivot fields into rows so that fields of the same type and width can share a codec. One codec
        # per field would make the generated method exceed the JVM's size limit for compilation.
        names_by_codec = defaultdict(list)
        for field in segment.fields:
            names_by_codec[
                replace(field, name="value", start=0, end=field.width)
            ].append(field.name)
        raw_df = filter_segment_records(tape, tape_format, [segment.key])
        raw_df = raw_df.unpivot(
            "ordinal",
            [f.raw().alias(f.name) for f in segment.fields],
            "field_name",
            "record",
        )
        fields = raw_df.withColumns(
            {"seg_key": F.lit(segment.key), "is_changed": F.lit(False)}
        )
        for codec, names in names_by_codec.items():
            uses_codec = F.col("field_name").isin(names)
            is_changed = F.when(uses_codec, codec.write() != F.col("record")).otherwise(
                F.col("is_changed")
            )
            fields = fields.withColumn(
                "value", F.when(uses_codec, codec.read())
            ).withColumn("is_changed", is_changed)
        return fields

    return (
        union_all(map(audit_segment, tape_format.tables.values()))
        .groupBy("seg_key", "field_name")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if("is_changed").alias("changed_count"),
            F.min(F.when(F.col("is_changed"), F.col("ordinal"))).alias(
                "first_changed_ordinal"
            ),
        )
    )


def orphan_counts(tape: DataFrame, tape_format: TapeFormat) -> DataFrame:
    """Count the records with no parent record for each child segment on the tape."""
    child_keys = [segment.key for segment in tape_format.segments if segment.parent]
    orphan_ordinal = F.when(F.isnull("parent_ordinal"), F.col("ordinal"))
    return (
        segment_tree(tape, tape_format)
        .filter(has_segment_key(child_keys))
        .groupBy("seg_key")
        .agg(
            F.count("*").alias("record_count"),
            F.count(orphan_ordinal).alias("orphan_count"),
            F.min(orphan_ordinal).alias("first_orphan_ordinal"),
            F.max(orphan_ordinal).alias("last_orphan_ordinal"),
        )
    )
