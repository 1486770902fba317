import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tallyworks.llm import queries
from tallyworks.llm.byte_network import ByteCNN
from tallyworks.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from tallyworks.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    row_multiset,
    documents,
    generate_text,
    read_stored_tuples,
    with_colliding_columns,
)
from tests.support import frame, values

TO_GREEK = str.maketrans("ghiklmnoprstu", "αβγδεζηθικλμν")
TO_OTHER_LATIN = str.maketrans("ghiklmnoprstu", "abcdefjqvwxyz")


def make_labelled_df(spark, rows):
    return with_colliding_columns(frame(spark, "text string, lang string", rows))


@pytest.fixture(scope="module")
def model(spark):
    """Language ID model trained on three synthetic languages."""
    alphabets = {"one": {}, "two": TO_GREEK, "three": TO_OTHER_LATIN}
    rows = [
        (generate_text(900, 0).translate(alphabet), lang)
        for lang, alphabet in alphabets.items()
    ]
    invalid_rows = [(None, "four"), ("123", "five"), ("text", None)]
    return train_language_model(make_labelled_df(spark, rows + invalid_rows), steps=80)


def test_held_out_accuracy(spark, warehouse):
    true_labels = dict(read_stored_tuples(warehouse, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, warehouse).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_held_out_labels_and_partitioning_do_not_affect_predictions(
    spark, tiny_warehouse, tmp_path
):
    is_held_out = expr("crc32(string(doc_id)) % 4 = 2")
    docs_df = read_table(spark, tiny_warehouse, "documents").repartition(3)
    relabelled_df = docs_df.withColumn(
        "lang", when(is_held_out, "wrong").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = row_multiset(
        queries.language_id(spark, tiny_warehouse), "doc_id", "lang_pred"
    )
    assert (
        row_multiset(queries.language_id(spark, str(tmp_path)), "doc_id", "lang_pred")
        == expected
    )


def test_training_tolerates_label_noise_and_learns_rare_languages(spark):
    rows = [(generate_text(400, n), "one") for n in range(100)]
    rows += [(generate_text(400, n), "ONE") for n in range(100, 104)]
    rows += [
        (generate_text(400, n).translate(TO_OTHER_LATIN), "rare")
        for n in range(104, 106)
    ]
    model = train_language_model(make_labelled_df(spark, rows), steps=120)
    texts = [generate_text(100, n) for n in range(200, 220)] + [
        generate_text(100, 220).translate(TO_OTHER_LATIN)
    ]
    predictions_df = identify_language(
        documents(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    assert values(predictions_df.filter("score > 0.8"), "lang_pred") == ["one"] * 20 + [
        "rare"
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        weight.astype(float) for weight in vars(ByteCNN.untrained(3, rng)).values()
    ]
    network = ByteCNN(*weights)
    windows = rng.integers(0, 256, (6, 20), np.uint8)
    labels = rng.integers(0, 3, 6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weight, gradient in zip(weights, network.gradients(windows, labels)):
        is_used = (weight != 0) | (weight.ndim == 1)
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, weight.shape) * is_used
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_edge_case_documents(spark, model):
    assert model.languages == ("one", "three", "two")
    rows = identify_language(documents(spark, EDGE_CASE_DOCS), model).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in EDGE_CASE_DOCS
    )
    assert Counter((row.doc_id, row.lang_pred == "und") for row in rows) == expected
    assert all((row.score == 0) == (row.lang_pred == "und") for row in rows)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = generate_text(2000, 1) + generate_text(6000, 2).translate(TO_OTHER_LATIN)
    (row,) = identify_language(documents(spark, [(1, text)]), model).collect()
    assert (row.lang_pred, row.score) == ("three", pytest.approx(0.75, abs=0.02))


def test_filter_drops_mixed_language_and_non_alphabetic_texts(spark, model):
    mixed_text = (
        generate_text(200, 1)
        + generate_text(100, 2).translate(TO_GREEK)
        + generate_text(200, 3).translate(TO_OTHER_LATIN)
    )
    texts = [
        generate_text(50, 4),
        generate_text(50, 5).translate(TO_GREEK),
        mixed_text,
        "12 34",
        None,
    ]
    docs_df = documents(spark, enumerate(texts))
    assert filter_by_language(docs_df, model).dtypes == docs_df.dtypes
    assert sorted(values(filter_by_language(docs_df, model), "doc_id")) == [0, 1]
    assert values(filter_by_language(docs_df, model, languages=["two"]), "doc_id") == [
        1
    ]


def test_empty_training_set_predicts_undetermined_and_keeps_alphabetic_texts(
    spark, model
):
    empty_model = train_language_model(make_labelled_df(spark, []))
    docs_df = documents(spark, [(1, "text"), (2, "12")])
    assert row_multiset(identify_language(docs_df, empty_model)) == Counter(
        [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert values(filter_by_language(docs_df, empty_model), "doc_id") == [1]
    assert identify_language(documents(spark, []), model).collect() == []


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            make_labelled_df(spark, zip("abc", "xyz")), most_languages=2
        )
