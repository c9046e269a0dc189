import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, lit, spark_partition_id

from headword import (
    Lexicon,
    MissingDictionaryError,
    lemma_stages,
    lemmatize,
    lemmatize_with_fallback,
)
from headword.operators import list_lookup
from headword.plans.settings import preferring
from headword.sources import schemas
from tests.helpers import to_multiset, make_df

EXAMPLES = [
    ("en", "The cats were running.", "The cat be run ."),
    ("en", "(cats), dogs!", "( cat ), dog !"),
    ("en", "Cats CATS", "Cats CATS"),
    ("en", "  cats\n\tdogs  ", "cat dog"),
    ("en", "\x01cats dogs\x01", "cats dogs"),
    ("en", "leaves foundings mice birds", "leaf founding mice birds"),
    ("en", "black cats gonna", "black cat going to"),
    ("en", "", ""),
    ("en", " \n", ""),
    ("en", None, None),
    (None, "cats,  dogs", "cats,  dogs"),
    ("fr", "chevaux cats", "cheval cats"),
    ("de", "Häuser", "Haus"),
    ("es", "niños", "niño"),
    ("no", "student studenter studentene", "student student student"),
    ("nb", "student studenter studentene", "student student student"),
    ("EN", "cats.", "cats ."),
]
TEXTS_SCHEMA = "lang string, text string"


def test_lemmatizes_without_key_column_and_preserves_duplicates(
    spark, lexicon, either_join
):
    assert to_multiset(
        lemmatize(make_df(spark, EXAMPLES * 2, TEXTS_SCHEMA), lexicon)
    ) == to_multiset(EXAMPLES * 2)


@pytest.mark.parametrize(
    "setting",
    [
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"},
        {"spark.sql.execution.arrow.useLargeVarTypes": "true"},
    ],
)
def test_results_are_independent_of_arrow_config(spark, lexicon, either_join, setting):
    with preferring(spark, setting):
        assert to_multiset(
            lemmatize(make_df(spark, EXAMPLES * 5, TEXTS_SCHEMA).coalesce(1), lexicon)
        ) == to_multiset(EXAMPLES * 5)


def test_duplicate_texts_are_distributed_across_blocks(
    spark, lexicon, no_broadcast, monkeypatch
):
    monkeypatch.setattr(list_lookup, "TOKENS_PER_BLOCK", 500)
    skewed_df = make_df(spark, EXAMPLES[:1] * 2000 + EXAMPLES, TEXTS_SCHEMA).coalesce(1)
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        results = (
            lemmatize(skewed_df, lexicon)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert to_multiset(row[:3] for row in results) == to_multiset(
        EXAMPLES[:1] * 2000 + EXAMPLES
    )
    assert max(to_multiset(row[3:] for row in results).values()) < 600


def test_passes_through_extra_columns_of_any_type(spark, lexicon, either_join):
    df = spark.sql("""
        SELECT 'en' AS lang, 'cats' AS text, timestamp_micros(1741000000123456) AS `written.at`, 1.50 AS price,
          map('a', array(1, null)) AS tags, named_struct('day', date '2025-03-03', 'raw', x'ff') AS detail
    """).withColumn("features", array_to_vector(lit([1.0, 2.0])))
    assert lemmatize(df, lexicon).collect() == [(*df.first(), "cat")]


def test_lang_accepts_column_or_literal_code(spark, lexicon, either_join):
    df = make_df(spark, [("fr", "cats chevaux")], "code string, body string")
    assert lemmatize(df, lexicon, "body", "body", lang="en").collect() == [
        ("fr", "cat chevaux")
    ]
    assert lemmatize(df, lexicon, "body", "body", lang=col("code")).collect() == [
        ("fr", "cats cheval")
    ]


def test_empty_lexicon_only_tokenizes(spark, either_join):
    empty_lexicon = Lexicon(make_df(spark, [], schemas.LEXICON))
    assert (
        lemmatize(make_df(spark, [("en", "cats.")], TEXTS_SCHEMA), empty_lexicon)
        .first()
        .lemmatized
        == "cats ."
    )


def test_strict_mode_reports_languages_missing_from_lexicon(spark, lexicon):
    df = make_df(
        spark,
        [("en", "a"), ("no", "a"), (None, "a"), ("pt", "a"), ("EN", None)],
        TEXTS_SCHEMA,
    )
    with pytest.raises(MissingDictionaryError, match="'EN', 'pt'$"):
        lemmatize(df, lexicon, strict=True)
    assert lemmatize(df, lexicon, lang="no", strict=True).count() == 5


def test_fallback_tries_nfc_then_lowercase(spark, lexicon):
    examples = [
        ("en", "Cats cats Birds", "cat cat Birds", 1),
        ("de", "Häuser Ha\N{COMBINING DIAERESIS}user HÄUSER", "Haus Haus hausen", 2),
        ("el", "ΛΌΓΟΥΣ", "λόγος", 1),
        (None, "Cats.", "Cats.", 0),
        ("en", None, None, 0),
    ]
    assert to_multiset(
        lemmatize_with_fallback(make_df(spark, examples, TEXTS_SCHEMA), lexicon)
    ) == to_multiset(examples)


def test_saved_pipeline_preserves_lexicon_and_column_names(
    spark, tmp_path, either_join
):
    in_memory_lexicon = Lexicon.from_pairs(
        make_df(
            spark, [("en", "cats", "cat")], "lang string, form string, lemma string"
        )
    )
    df = make_df(spark, [(7, "en", " cats! ")], "id long, code string, body string")
    lemma_stages(in_memory_lexicon, "body", "code").fit(df.limit(0)).save(
        str(tmp_path / "model")
    )

    assert PipelineModel.load(str(tmp_path / "model")).transform(
        df
    ).first().asDict() == {
        "id": 7,
        "code": "en",
        "body": " cats! ",
        "document": " cats! ",
        "token": ["cats", "!"],
        "lemma": [("cats", "cat"), ("!", None)],
        "finished_lemma": ["cat", "!"],
    }
