import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows_of
from tillwise.llm.jobs import document_languages
from tillwise.llm.language_id import (
    fit_language_model,
    filter_by_language,
    with_languages,
)
from tillwise.session import create_local_dataframe

SAMPLES = {
    "de": "Der Zug fährt jeden Morgen durch das schöne Tal und hält zwischen den kleinen Dörfern.",
    "en": "The weather was bright that morning, and we walked through the quiet town with them.",
    "fr": "Nous sommes allés à la plage avec les enfants, et le ciel était très beau aujourd'hui.",
    "ru": "Сегодня утром мы долго гуляли по тихому городу и говорили о хорошей погоде весной.",
    "zh": "今天早上我们在安静的城市里散步了很久，还一起谈论了春天的好天气和孩子们的学习。",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SAMPLES.items(), (None, "no label"), ("xx", None), ("yy", "123")]
    return fit_language_model(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, LABELLED_SCHEMA), "bucket", "n"
        )
    )


def predict_languages(spark, model, texts):
    return with_languages(documents(spark, texts), model).orderBy("doc_id").collect()


def test_held_out_accuracy(spark, medium_dir):
    labels = pq.read_table(
        f"{medium_dir}/documents.parquet", columns=["doc_id", "lang"]
    )
    ground_truth = dict(rows_of(labels))
    result = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in result) == list(ground_truth)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    is_correct = [
        row.lang_pred == ground_truth[row.doc_id] for row in result if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    documents_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    relabelled_df = documents_df.withColumn(
        "lang", when(is_held_out, "secret").otherwise(col("lang"))
    )
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before_df, after_df = (
        document_languages(spark, data_dir) for data_dir in (small_dir, str(tmp_path))
    )
    assert rows_of(after_df) == [
        pytest.approx(row, abs=1e-4) for row in rows_of(before_df)
    ]


def test_reports_language_proportions_and_ignores_single_foreign_word(spark, model):
    english, german, russian = (
        SAMPLES[lang].split()[:10] for lang in ("en", "de", "ru")
    )
    texts = [english * 12 + german * 6 + russian * 2, english * 20 + ["zwischen"]]
    mixed, mostly_english = predict_languages(
        spark, model, [" ".join(words) for words in texts]
    )
    assert dict(mixed.languages) == pytest.approx(
        {"en": 0.6, "de": 0.3, "ru": 0.1}, abs=0.03
    )
    assert (mixed.lang_pred, mixed.score) == ("en", pytest.approx(0.6, abs=0.03))
    assert (mostly_english.languages, mostly_english.score) == (
        [("en", 1.0)],
        pytest.approx(1),
    )


def test_scores_full_text_regardless_of_case_or_script(spark, model):
    english_then_french = f"{SAMPLES['en']} " * 2000 + f"{SAMPLES['fr']} " * 5000
    texts = [english_then_french, SAMPLES["ru"].upper(), f"the {SAMPLES['zh']} with"]
    assert [row.lang_pred for row in predict_languages(spark, model, texts)] == [
        "fr",
        "ru",
        "zh",
    ]


def test_handles_edge_case_texts(spark, model, tiny_batches):
    assert model.languages == list(SAMPLES)
    for row in predict_languages(spark, model, [*EDGE_CASE_TEXTS, "€ → ½ ٣"]):
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SAMPLES if has_letter else ["und"])
        assert (
            0 < row.score <= 1 if has_letter else (row.score, row.languages) == (0, [])
        )


def test_breaks_ties_by_language_name(spark):
    tied_model = fit_language_model(
        create_local_dataframe(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    )
    (row,) = predict_languages(spark, tied_model, ["same"])
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    texts = [SAMPLES["en"], SAMPLES["de"], SAMPLES["de"], None, "12 34"]
    documents_df = with_conflicting_columns(
        documents(spark, texts, [1, None, None, 4, 5]), "score", "lang_pred"
    )
    assert (
        filter_by_language(documents_df, model).collect() == documents_df.collect()[:3]
    )
    assert (
        filter_by_language(documents_df, model, wanted=["en"]).collect()
        == documents_df.collect()[:1]
    )


def test_filter_drops_scripts_missing_from_training_data(spark, small_dir):
    latin_model = fit_language_model(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    documents_df = documents(
        spark, [SAMPLES["ru"] * 20, SAMPLES["zh"] * 20, SAMPLES["en"]]
    )
    assert [
        row.doc_id for row in filter_by_language(documents_df, latin_model).collect()
    ] == [2]


def test_empty_tables(spark, model):
    assert predict_languages(spark, model, []) == []
    (row,) = predict_languages(
        spark,
        fit_language_model(create_local_dataframe(spark, [], LABELLED_SCHEMA)),
        ["Words"],
    )
    assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])
