"""Test scalability properties of the physical plans that query results on small tables cannot reveal."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tapewell.formats import PRODUCTION, WELLS, production
from tapewell.operators import joins
from tapewell.operators.hierarchy import segment_tree
from tapewell.operators.profiling import count_duplicates
from tapewell.operators.segments import decode_segment
from tapewell.plans import analytics, views
from tapewell.plans.districts import districts
from tapewell.plans.lease_months import lease_months
from tapewell.plans.tape_contents import minor_segments
from tapewell.plans.tape_encoding import encode_tape
from tapewell.queries import catalog
from tapewell.session import overridden, partition_bytes
from tapewell.sources.scratch import LOCAL_SCRATCH_VARIABLE, scratch_folder, stage
from tapewell.validation.checks import check
from tapewell.validation.suites import SUITES
from tests.compare import collect_sorted_rows
from tests.records import (
    well_bore_record,
    cycle_record,
    lease_record,
    record,
    report,
    table,
)

ROW_COUNT = 60_000

# Scale thresholds down to match the test data: disable auto-broadcast joins and target 16 kB partitions.
CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def cluster(spark, monkeypatch):
    for module in (joins, views):
        monkeypatch.setattr(module, "MIN_ROWS_PER_PIECE", 1000)
    with overridden(spark, CLUSTER_CONF):
        yield spark


def generate_table(spark, name: str, num_rows: int = ROW_COUNT, **overrides: str):
    """Generate rows with valid defaults, overriding the given columns with SQL expressions over a sequential `id`."""
    template_df = table(spark, name, {})
    values = {
        column: F.lit(value).cast(dtype)
        for (column, dtype), value in zip(template_df.dtypes, template_df.first())
    }
    values |= {column: F.expr(sql) for column, sql in overrides.items()}
    return spark.range(num_rows, numPartitions=8).withColumns(values).drop("id")


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_partition(df) -> list[int]:
    return list(
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
        .value_counts()
    )


def collect_shuffle_metrics(df, metric: str) -> list[int]:
    """Execute the DataFrame and return the given metric for each shuffle in the executed plan."""
    df.toArrow()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    values = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            values.append(node.longMetric(metric).value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return values


DISTINCT = "string(id)"
A_THIRD_EQUAL = "string(if(id % 3 = 0, 0, id))"
NOISE = "md5(string(id))"


def test_aqe_splits_lease_join_skewed_by_one_operator(cluster):
    joined_df = analytics.lease_operators(
        generate_table(
            cluster, "p4_root", lease_nbr=NOISE, operator_number=A_THIRD_EQUAL
        ),
        generate_table(cluster, "p5_organizations", 100, operator_number=DISTINCT),
    )
    assert (
        joined_df.toArrow().num_rows == ROW_COUNT
        and "skew=true" in get_executed_plan(joined_df)
    )


def wells_of_a_lease_in_the_saved_view(spark, api_number=NOISE):
    return spark.sql(
        views.WELL_DETAILS.sql,
        wells=stage(
            generate_table(
                spark, "wells", api_number=api_number, lease_id=A_THIRD_EQUAL
            ).coalesce(1),
            "wells",
        ),
        lease_operators=generate_table(
            spark, "lease_operators", 100, lease_id=DISTINCT
        ),
        rrc_districts=districts(spark),
    )


def copies_in_the_saved_view(spark):
    return wells_of_a_lease_in_the_saved_view(spark, api_number="'the same'")


def copies_of_a_well(spark):
    return analytics.wells(
        generate_table(spark, "wells_root", api_number=A_THIRD_EQUAL),
        generate_table(spark, "wells_completion", api_number=DISTINCT),
        generate_table(spark, "wells_new_location", 10, api_number=DISTINCT),
    )


def copies_of_a_report(spark):
    reports_df = generate_table(spark, "production_report", lease_nbr=A_THIRD_EQUAL)
    return analytics.oil_production(
        reports_df, generate_table(spark, "production_cycle", lease_nbr=DISTINCT)
    )


def copies_of_a_cycle(spark):
    cycles_df = generate_table(spark, "production_cycle", lease_nbr=A_THIRD_EQUAL)
    return analytics.oil_production(
        generate_table(spark, "production_report", lease_nbr=DISTINCT), cycles_df
    )


def copies_on_a_lease(spark):
    operators_df = generate_table(spark, "lease_operators", 100, lease_id=DISTINCT)
    return views.WELL_DETAILS.over(
        wells=generate_table(spark, "wells", lease_id=A_THIRD_EQUAL),
        lease_operators=operators_df,
    )


def copies_in_one_file(spark):
    reports_df = stage(
        generate_table(spark, "production_report", lease_nbr=A_THIRD_EQUAL).coalesce(1),
        "reports",
    )
    return analytics.oil_production(
        reports_df, generate_table(spark, "production_cycle", lease_nbr=DISTINCT)
    )


@pytest.mark.parametrize(
    "build",
    [
        copies_of_a_well,
        copies_of_a_report,
        copies_of_a_cycle,
        copies_on_a_lease,
        copies_in_one_file,
        wells_of_a_lease_in_the_saved_view,
        copies_in_the_saved_view,
    ],
)
def test_join_spreads_hot_key_across_partitions(cluster, build):
    with overridden(cluster, {"spark.sql.adaptive.enabled": "false"}):
        sizes = count_rows_per_partition(build(cluster))
    assert sum(sizes) == ROW_COUNT and max(sizes) < 0.2 * ROW_COUNT


def test_join_spreads_millions_of_duplicates_from_small_file_across_partitions(spark):
    roots_df = stage(
        generate_table(spark, "wells_root", 3_000_000).coalesce(1), "roots"
    )
    assert (
        spark.read.load(roots_df.inputFiles(), "binaryFile").select("length").first()[0]
        < 200_000
    )
    with overridden(spark, CLUSTER_CONF):
        wells_df = analytics.wells(
            roots_df,
            generate_table(spark, "wells_completion", 1),
            generate_table(spark, "wells_new_location", 1),
        )
        sizes = count_rows_per_partition(wells_df.select("is_active"))
    assert sum(sizes) == 3_000_000 and max(sizes) < 0.1 * sum(sizes)


def test_all_hot_keys_are_detected_when_there_are_many(spark):
    df = stage(spark.range(6_000_000).selectExpr("id div 40000 AS key"), "keys")
    with overridden(spark, CLUSTER_CONF):
        assert joins.find_hot_keys(df, ["key"]).count() == 150


@pytest.mark.parametrize("name", ["view_violations", "view_wells"])
def test_building_view_triggers_no_spark_jobs(spark, data_root, name):
    spark.sparkContext.setJobGroup(name, "planning")
    catalog()[name](spark, str(data_root / "sf0.1"))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(name)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, how):
    def create_keyed_df(value_col: str, key_expr: str):
        return cluster.range(12_000, numPartitions=8).selectExpr(
            f"{key_expr} AS key", f"id % 2 AS {value_col}"
        )

    left_df = create_keyed_df(
        "a", "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END"
    )
    right_df = create_keyed_df("b", "CASE id % 4 WHEN 0 THEN 3 ELSE id div 2 END")
    assert (
        joins.find_hot_keys(left_df, ["key"]).count() == 3
        and joins.find_hot_keys(right_df, ["key"]).count() == 1
    )
    salted_df = joins.salted_join(
        left_df, right_df, ["key"], how, salt_right=how == "inner"
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


def test_salting_adds_little_shuffle_overhead_for_unskewed_keys(cluster):
    roots_df = stage(
        generate_table(cluster, "wells_root", api_number=DISTINCT), "roots"
    )
    completions_df = generate_table(cluster, "wells_completion", api_number=DISTINCT)
    unsalted_df = roots_df.join(completions_df, "api_number")
    salted_df = joins.salted_join(roots_df, completions_df, ["api_number"])
    assert sum(collect_shuffle_metrics(salted_df, "shuffleBytesWritten")) < 1.3 * sum(
        collect_shuffle_metrics(unsalted_df, "shuffleBytesWritten")
    )


def test_aqe_splits_skewed_salted_join_with_one_side_grouped_by_join_key(cluster):
    # One key has too few rows to be salted but accounts for most of the bytes.
    skewed_columns = {
        "api_number": "string(if(id < 900, 0, id))",
        "total_depth": f"if(id < 900, sha2({NOISE}, 512), '')",
    }
    completion_counts_df = (
        generate_table(cluster, "wells_completion", 6000, api_number=DISTINCT)
        .groupBy("api_number")
        .count()
    )
    joined_df = joins.salted_join(
        generate_table(cluster, "wells_root", 6000, **skewed_columns),
        completion_counts_df,
        ["api_number"],
    )
    assert joined_df.toArrow().num_rows == 6000 and "skew=true" in get_executed_plan(
        joined_df
    )


def test_joins_are_rejected_when_salting_would_change_results(spark):
    with pytest.raises(ValueError):
        joins.salted_join(
            spark.range(1), spark.range(1), ["id"], "left", salt_right=True
        )
    with pytest.raises(TypeError):
        joins.splittable_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_count_duplicates_shuffles_each_row_once(cluster):
    roots_df = stage(
        generate_table(cluster, "wells_root", api_number=DISTINCT), "roots"
    )
    assert (
        ROW_COUNT
        <= sum(
            collect_shuffle_metrics(
                count_duplicates(roots_df, ["api_number"]), "shuffleRecordsWritten"
            )
        )
        < 1.1 * ROW_COUNT
    )


@pytest.mark.parametrize("key", [A_THIRD_EQUAL, f"nullif({A_THIRD_EQUAL}, '0')"])
@pytest.mark.parametrize(
    "depth, repeated_rows", [(DISTINCT, 0), ("string(NULL)", ROW_COUNT // 3 - 1)]
)
def test_count_duplicates_aggregates_hot_keys_separately(
    cluster, key, depth, repeated_rows
):
    roots_df = stage(
        generate_table(cluster, "wells_root", api_number=key, total_depth=depth),
        "roots",
    )
    counts_df = count_duplicates(roots_df, ["api_number"])
    assert (
        max(collect_shuffle_metrics(counts_df, "shuffleRecordsWritten"))
        == ROW_COUNT - ROW_COUNT // 3
    )
    assert collect_sorted_rows(counts_df) == [
        (ROW_COUNT, ROW_COUNT // 3 - 1, repeated_rows)
    ]


def test_duplicate_lease_months_are_summed_and_validated_without_join_explosion(spark):
    num_copies = 300_000
    reports_df = generate_table(
        spark, "production_report", num_copies, oil_production_bbl="2L"
    )
    cycles_df = generate_table(spark, "production_cycle", num_copies)
    assert collect_sorted_rows(
        lease_months(reports_df, cycles_df), "oil_production_bbl"
    ) == [(2 * num_copies**2,)]
    validation_df = check(
        analytics.weighted_reports(reports_df, cycles_df),
        SUITES["oil_production"],
        weight="copies",
    )
    assert collect_sorted_rows(
        validation_df.where("NOT passed"), "rule_name", "n_failed"
    ) == [("unique", num_copies**2)]


def test_duplicate_organizations_are_deduplicated_and_validated_without_join_explosion(
    spark,
):
    num_copies = 100_000
    leases_df = generate_table(spark, "p4_root", num_copies, lease_nbr=DISTINCT)
    organizations_df = generate_table(spark, "p5_organizations", num_copies)
    assert (
        analytics.deduplicated_lease_operators(leases_df, organizations_df)
        .dropna()
        .count()
        == num_copies
    )
    validation_df = check(
        analytics.weighted_leases(leases_df, organizations_df),
        SUITES["lease_operators"],
        weight="copies",
    )
    assert collect_sorted_rows(
        validation_df.where("NOT passed"), "rule_name", "n_failed"
    ) == [("unique", num_copies**2)]


def test_children_of_one_parent_are_decoded_across_partitions(cluster):
    record_col = (
        F.when(F.col("id") == 0, F.lit(lease_record()))
        .when(F.col("id") == 1, F.lit(cycle_record()))
        .otherwise(F.lit(report()))
    )
    single_lease_df = cluster.range(300_000).select(
        F.col("id").alias("ordinal"), record_col.alias("record")
    )
    sizes = count_rows_per_partition(
        decode_segment(single_lease_df, PRODUCTION, production.REPORT).where(
            "rpt_cycle_key_yymm = '2401'"
        )
    )
    assert sum(sizes) == 299_998 and max(sizes) < 0.2 * sum(sizes)


def locations(tape, tape_format):
    return decode_segment(tape, tape_format, tape_format.segment("13"))


@pytest.mark.parametrize(
    "decode, key", [(minor_segments, "06"), (segment_tree, "06"), (locations, "13")]
)
def test_partition_size_stays_bounded_as_highly_compressible_tape_grows(
    spark, decode, key
):
    target_bytes = 16 << 20
    busy_cluster_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    record_col = F.when(
        F.col("id") == 0, F.lit(well_bore_record("00300007"))
    ).otherwise(F.lit(record(WELLS, key)))
    for num_children in (250_000, 1_000_000):
        single_well_df = spark.range(num_children + 1).select(
            F.col("id").alias("ordinal"), record_col.alias("record")
        )
        with overridden(spark, busy_cluster_conf):
            sizes = count_rows_per_partition(
                decode(single_well_df, WELLS)
                .where("ordinal > 0 AND api_number = '00300007'")
                .select()
            )
        assert (
            sum(sizes) == num_children
            and max(sizes) * WELLS.record_length < 3 * target_bytes
        )


@pytest.mark.parametrize(
    "size, expected",
    [("5000", 5000), ("5000b", 5000), ("16k", 16 << 10), ("64MB", 64 << 20)],
)
def test_partition_bytes_parses_size_units(spark, size, expected):
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": size}):
        assert partition_bytes(spark) == expected


def test_sort_spreads_identical_records_across_partitions(cluster):
    sizes = count_rows_per_partition(
        encode_tape(WELLS, {"wells_root": generate_table(cluster, "wells_root")})
    )
    assert sum(sizes) == ROW_COUNT and max(sizes) < 0.2 * ROW_COUNT


def test_sort_spreads_tied_violations_across_partitions(cluster):
    overrides = {
        "lease_nbr": "string(id < 0)",
        "present_oil_status_bbl": "1L",
        "oil_production_bbl": "xxhash64(id)",
    }
    violations_df = views.VIOLATIONS.over(
        oil_production=generate_table(cluster, "oil_production", **overrides),
        lease_operators=table(cluster, "lease_operators", {}),
        wells=table(cluster, "wells", {}),
    )
    sizes = count_rows_per_partition(violations_df)
    assert sum(sizes) == ROW_COUNT and max(sizes) < 0.2 * ROW_COUNT


@pytest.mark.parametrize(
    "name",
    [
        "view_violations",
        "idle_wells_by_operator",
        "chart_land_water",
        "tape_p4_segment_tree",
        "depth_quantiles",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_unbounded_broadcasts(
    cluster, data_root, name
):
    plan = get_executed_plan(catalog()[name](cluster, str(data_root / "sf0.001")))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)
    assert all(
        re.search("LocalTableScan|_hot_key", child_node)
        for child_node in re.findall(r"BroadcastExchange.*\n(.*)", plan)
    )


def test_top_operators_query_does_not_scan_well_tables(spark, data_root):
    input_files = catalog()["top_operators_by_district"](
        spark, str(data_root / "sf0.001")
    ).inputFiles()
    assert len(input_files) == 4 and not any("wells_" in path for path in input_files)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_root):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            catalog()["chart_depth_histogram"](spark, str(data_root / "sf0.001"))
        )
    assert "EqualTo(oil_code,O)" in plan
    schemas = re.findall(
        r"ReadSchema: struct<(.*?)(?:,_tmp_metadata_row_index:bigint)?>", plan
    )
    assert set(schemas) == {
        f"api_number:string{extra_field}"
        for extra_field in ("", ",oil_code:string", ",total_depth:string")
    }


def test_totals_by_lease_read_counties_but_prune_coordinates(spark, data_root):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            catalog()["view_total_by_lease"](spark, str(data_root / "sf0.001"))
        )
    assert "loc_county" in plan and not re.search("latitude|longitude", plan)


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder(spark, "trial").startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_does_not_fall_back_to_local_scratch(
    monkeypatch, tmp_path
):
    monkeypatch.setenv(LOCAL_SCRATCH_VARIABLE, str(tmp_path))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "trial")
