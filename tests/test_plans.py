"""Tests that query plans stay balanced under data skew and do not recompute expensive steps."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from headword import explode_lemmas, lemmatize, lemmatize_with_fallback
from headword.corpus import frequencies, index, phrases, sketches, words
from headword.dictionary import usage
from headword.folder import HadoopDirectory
from headword.operators import requests
from headword.plans import ranking
from headword.plans.joins import fits_broadcast, lookup_join, repeated_join
from headword.plans.lineage import (
    pin,
    checkpoint_result,
    release_checkpoints,
    create_scratch_folder,
    scratch_scope,
)
from headword.plans.ranking import add_group_offsets, top_n_per_group
from headword.plans.settings import BROADCAST_LIMIT_SETTING, preferring
from headword.sources import schemas
from headword.sources.readers import read_rows, repartition_small_scan
from tests.helpers import to_multiset, make_corpus, make_df, get_physical_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return 40,000 rows, half with key 0 and a few with a null key."""
    return spark.range(40_000, numPartitions=8).selectExpr(
        "id", "nullif(if(id % 2 = 0, 0, id % 3001), 7) AS key"
    )


@pytest.fixture
def texts(spark, odd_dir):
    return read_rows(spark, odd_dir / "texts.parquet", schemas.TEXTS)


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(0, 2000, 3).selectExpr("id AS key", "id * 2 AS value")
    assert to_multiset(lookup_join(skewed, lookup_df, ["key"], how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, no_broadcast):
    duplicates_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id DIV 40000 AS key"
    )
    with preferring(spark, NO_COALESCE_CONF):
        assert (
            largest_partition_fraction(
                lookup_join(duplicates_df, spark.range(9).toDF("key"), ["key"])
            )
            < 0.4
        )


def test_repeated_join_avoids_shuffle_for_downstream_aggregation(spark, skewed):
    with repeated_join(skewed, "key", small=True, then_by="id") as join:
        aggregated = join(spark.range(9).toDF("key")).groupBy("id").count()
        assert "ENSURE_REQUIREMENTS" not in get_physical_plan(aggregated)


def test_repeated_join_to_large_table_shuffles_only_that_table(
    spark, skewed, no_broadcast
):
    with repeated_join(skewed, "key", small=False) as join:
        plan = get_physical_plan(join(spark.range(9).toDF("key")))
        assert "InMemoryTableScan" in plan and plan.count("ENSURE_REQUIREMENTS") == 1


def test_fits_broadcast_counts_bytes_in_nested_arrays(spark):
    schema = "items array<struct<text: string>>"
    with preferring(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(make_df(spark, [([("x" * 100,)],), (None,)], schema))
        assert not fits_broadcast(make_df(spark, [([("x" * 100,)] * 10,)], schema))


def test_group_offsets_match_row_number_window_with_one_shuffle(
    spark, skewed, no_broadcast, monkeypatch
):
    expected = skewed.select(
        "*", F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    )
    plans = []
    monkeypatch.setattr(
        ranking, "pin", lambda df: plans.append(get_physical_plan(df)) or pin(df)
    )
    with preferring(
        spark,
        NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "999"},
    ):
        numbered = add_group_offsets(skewed, ["key"], "id", "number")
        assert to_multiset(numbered) == to_multiset(expected)
        assert len(numbered.inputFiles()) == 8
    assert [
        plan.count(" Exchange ") for plan in (*plans, get_physical_plan(numbered))
    ] == [1, 0]


def test_top_n_per_group_matches_row_number_window(skewed):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    expected = skewed.withColumn("place", row_number).filter("place <= 3")
    assert to_multiset(
        top_n_per_group(skewed, ["key"], [desc("id")], 3)
    ) == to_multiset(expected)


def test_salted_join_and_top_n_are_deterministic_after_shuffle_output_loss(
    spark, skewed, no_broadcast
):
    joined = lookup_join(skewed.repartition(8), spark.range(3001).toDF("key"), ["key"])
    with preferring(spark, NO_COALESCE_CONF):
        top_n_df = top_n_per_group(joined, ["key"], [desc("id")], 3)
        expected = to_multiset(top_n_df.collect())
        # Simulate executor loss by unregistering one map task's output from each shuffle.
        spark_env = spark._jsc.sc().env()
        tracker = spark_env.mapOutputTracker()
        for shuffle_id in sorted(
            map(int, tracker.shuffleStatuses().keys().mkString(",").split(","))
        )[-5:]:
            tracker.unregisterMapOutput(
                shuffle_id, 0, spark_env.blockManager().blockManagerId()
            )
            assert tracker.findMissingPartitions(shuffle_id).get().nonEmpty()
        assert to_multiset(top_n_df.collect()) == expected


def test_repartitions_only_input_with_fewer_partitions_than_cores(spark):
    n_cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(spark.range(999, numPartitions=1)).rdd.getNumPartitions()
        == n_cores
    )
    assert "Exchange" not in get_physical_plan(
        repartition_small_scan(spark.range(999, numPartitions=n_cores))
    )


def test_pin_writes_to_checkpoint_dir(spark):
    files = pin(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_directories_created_inside_it(spark):
    outer_dir = create_scratch_folder(spark)
    with scratch_scope():
        inner_dir = create_scratch_folder(spark)
        assert HadoopDirectory(spark, inner_dir).exists()
    assert (
        HadoopDirectory(spark, outer_dir).exists()
        and not HadoopDirectory(spark, inner_dir).exists()
    )


def test_checkpoint_result_deletes_intermediates_and_retains_result_until_released(
    spark, texts
):
    scratch_dirs = []
    result = checkpoint_result(
        lambda: scratch_dirs.append(create_scratch_folder(spark)) or spark.range(3)
    )
    assert result.count() == 3 and not HadoopDirectory(spark, *scratch_dirs).exists()
    checkpoint_file = HadoopDirectory(spark, result.inputFiles()[0])
    release_checkpoints(result, texts)
    assert not checkpoint_file.exists() and texts.count() > 0


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)


def test_lemmatize_avoids_shuffle_and_allows_predicate_pushdown_and_column_pruning(
    texts, lexicon
):
    plan = get_physical_plan(
        lemmatize(texts, lexicon).filter("batch_id = 2").select("lemmatized")
    )
    assert "Exchange" not in plan
    assert "EqualTo(batch_id,2)" in plan
    assert "ReadSchema: struct<batch_id:bigint,lang:string,text:string>" in plan


def test_large_lexicon_is_never_broadcast(
    spark, texts, lexicon, no_broadcast, monkeypatch
):
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: pytest.fail("a variable was broadcast"),
    )
    for result in (lemmatize(texts, lexicon), explode_lemmas(texts, lexicon)):
        assert "Broadcast" not in get_physical_plan(
            result
        ) and "EvalPython" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "analysis",
    [
        lemmatize_with_fallback,
        explode_lemmas,
        words.lemma_bags,
        frequencies.batch_lemma_counts,
        frequencies.daily_lemma_counts,
        phrases.recurring_ngrams,
        index.build_index,
        sketches.daily_summaries,
        sketches.frequent_pairs,
        usage.coverage,
        usage.top_unknown_forms,
        usage.ambiguous_forms_in_use,
        usage.changed_token_sample,
    ],
)
def test_texts_are_tokenized_and_looked_up_once(texts, lexicon, analysis):
    plan = get_physical_plan(analysis(texts, lexicon))
    assert plan.count("regexp_extract_all(") == 1
    assert plan.count("look_up(") <= 1
    assert not any(
        node in plan
        for node in ("SinglePartition", "BatchEvalPython", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("parse", [requests.parse_lines, requests.parse_term_counts])
def test_bodies_are_decoded_once_with_route_filter_pushed_down(spark, odd_dir, parse):
    plan = get_physical_plan(
        parse(read_rows(spark, odd_dir / "requests.parquet", schemas.REQUESTS))
    )
    assert plan.count("ArrowEvalPython") == 1 and "EqualTo(route," in plan


def test_build_responses_avoids_shuffle(spark, odd_dir, lexicon):
    decoded = requests.decode_requests(
        read_rows(spark, odd_dir / "requests.parquet", schemas.REQUESTS)
    )
    plan = get_physical_plan(requests.build_responses(decoded, lexicon))
    assert "Exchange" not in plan and plan.count("sort_array(") == 1


def test_per_row_cost_scales_linearly_with_token_count(spark, lexicon):
    """A quadratic step that scans the whole array for each token would not finish on these inputs."""
    distinct_words = [f"w{i}" for i in range(200_000)]
    corpus_df = make_corpus(spark, [" ".join(distinct_words)])
    assert index.build_index(corpus_df, lexicon).agg(
        F.max("positions"), F.sum("freq")
    ).first() == ("99999", 200_000)

    request = (
        1,
        "counts",
        "en",
        json.dumps({"lines": dict.fromkeys(distinct_words, 1)}),
    )
    decoded = requests.decode_requests(make_df(spark, [request], schemas.REQUESTS))
    assert list(
        json.loads(requests.build_responses(decoded, lexicon).first().response)
    ) == sorted(distinct_words)
