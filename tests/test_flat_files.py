import random

import pytest
from pyspark.sql import functions as F

from tapewell.formats import PRODUCTION
from tapewell.plans.tape_audits import alignment
from tapewell.sources.fixed_records import (
    MANIFEST,
    FixedRecordReader,
    FixedRecordWriter,
    WrittenPart,
)
from tapewell.sources.tapes import read_flat_files, read_tape, write_flat_files
from tests.compare import collect_sorted_rows
from tests.records import lease_record, tape


def scan(path, record_length, **options) -> list[tuple[int, bytes]]:
    """Read (ordinal, record) pairs from every input split without Spark."""
    reader = FixedRecordReader(
        {"path": path.as_uri(), "recordLength": record_length, **options}
    )
    batches = [batch for split in reader.partitions() for batch in reader.read(split)]
    return [
        (row["ordinal"], row["record"])
        for batch in batches
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("split_bytes", [1, 7, 50, 10_000])
def test_ordinals_are_contiguous_across_splits_and_files(tmp_path, split_bytes):
    records = [random.Random(seed).randbytes(7) for seed in range(60)]
    for name, part in {
        "b": records[25:],
        "a": records[:25],
        "ab": [],
        "_SUCCESS": [b"x"],
        ".a.crc": [b"x"],
    }.items():
        (tmp_path / name).write_bytes(b"".join(part))
    assert scan(tmp_path, 7, splitBytes=split_bytes) == list(enumerate(records))


def test_split_is_read_in_multiple_batches(tmp_path):
    records = [number.to_bytes(1000, "big") for number in range(3000)]
    (tmp_path / "tape").write_bytes(b"".join(records))
    assert scan(tmp_path / "tape", 1000) == list(enumerate(records))


def test_trailing_partial_record_raises_unless_dropped_or_kept(tmp_path):
    (tmp_path / "1").write_bytes(b"aaab")
    (tmp_path / "2").write_bytes(b"ccc")
    with pytest.raises(ValueError, match="partial record: 1 of 3 bytes"):
        scan(tmp_path, 3)
    assert scan(tmp_path, 3, partialRecord="drop") == [(0, b"aaa"), (1, b"ccc")]
    assert scan(tmp_path, 3, partialRecord="keep") == [
        (0, b"aaa"),
        (1, b"b"),
        (2, b"ccc"),
    ]


def test_max_records_prunes_splits_and_does_not_count_partial_records(tmp_path):
    (tmp_path / "1").write_bytes(b"aab")
    (tmp_path / "2").write_bytes(b"ccdd" * 1000)
    options = {"partialRecord": "keep", "maxRecords": 2, "splitBytes": 4}
    assert scan(tmp_path, 2, **options) == [(0, b"aa"), (1, b"b"), (2, b"cc")]
    assert (
        len(
            FixedRecordReader(
                {"path": tmp_path.as_uri(), "recordLength": 2, **options}
            ).partitions()
        )
        == 2
    )


@pytest.mark.parametrize("length, options", [(0, {}), (3, {"partialRecord": "pad"})])
def test_invalid_options_are_rejected(tmp_path, length, options):
    with pytest.raises(ValueError):
        scan(tmp_path, length, **options)


def test_missing_tape_raises_file_not_found(tmp_path):
    with pytest.raises(FileNotFoundError):
        scan(tmp_path / "absent", 3)
    (tmp_path / MANIFEST).write_text("gone/part-0.ebc\n")
    with pytest.raises(FileNotFoundError, match="lacks 1 of its files"):
        scan(tmp_path, 3)


def test_commit_excludes_output_of_failed_task_attempt(tmp_path):
    writer = FixedRecordWriter(tmp_path.as_uri(), overwrite=True)
    output_dir = tmp_path / writer.subfolder
    output_dir.mkdir()
    (output_dir / "part-0-lost.ebc").write_bytes(b"a")
    (output_dir / "part-0-retry.ebc").write_bytes(b"aabb")
    writer.commit([WrittenPart("part-0-retry.ebc"), WrittenPart(None)])
    assert scan(tmp_path, 2) == scan(output_dir, 2) == [(0, b"aa"), (1, b"bb")]


def test_empty_file_has_no_records(spark, tmp_path):
    (tmp_path / "tape").touch()
    assert read_flat_files(spark, str(tmp_path / "tape"), 10).count() == 0


def test_write_preserves_order_and_overwrites_only_on_success(spark, tmp_path):
    path = str(tmp_path / "new folder" / "tape")
    records = [random.Random(seed).randbytes(5) for seed in range(200)]
    write_flat_files(
        tape(spark, records)
        .repartitionByRange(3, "ordinal")
        .sortWithinPartitions("ordinal"),
        path,
    )
    part_files = sorted(tmp_path.rglob("*.ebc"))
    assert len(part_files) == 3 and b"".join(
        part.read_bytes() for part in part_files
    ) == b"".join(records)

    with pytest.raises(Exception, match="null records"):
        write_flat_files(
            spark.range(1).select(F.lit(None).cast("binary").alias("record")), path
        )
    assert collect_sorted_rows(read_flat_files(spark, path, 5, splitBytes=200)) == list(
        enumerate(records)
    )

    write_flat_files(tape(spark, records[:1]), path)
    assert [part.read_bytes() for part in tmp_path.rglob("*.ebc")] == records[:1]
    tape(spark, records[1:2]).write.format("fixed_records").mode("append").save(path)
    assert collect_sorted_rows(read_flat_files(spark, path, 5)) == list(
        enumerate(records[:2])
    )


def test_alignment_reports_truncated_file(spark, tmp_path):
    (tmp_path / "tape.ebc").write_bytes(lease_record() * 2 + lease_record()[:30])
    truncated_df = read_tape(
        spark, str(tmp_path / "tape.ebc"), PRODUCTION, partial_record="keep"
    )
    assert collect_sorted_rows(alignment(truncated_df, PRODUCTION)) == [
        (102, 234, 2, 30, 2, False, True)
    ]
    assert (
        not alignment(truncated_df.filter("ordinal > 0"), PRODUCTION, stored_bytes=234)
        .first()
        .is_complete
    )


def test_overwrite_preserves_files_from_other_writers(spark, tmp_path):
    (tmp_path / "theirs").write_bytes(b"old")
    write_flat_files(tape(spark, [b"new"]), str(tmp_path))
    assert (
        scan(tmp_path, 3) == [(0, b"new")]
        and (tmp_path / "theirs").read_bytes() == b"old"
    )
