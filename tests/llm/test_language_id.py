import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake.llm.byte_network import ByteNetwork, split_into_windows
from spendlake.llm.language_id import identify_languages, train_language_classifier
from spendlake.llm.queries import language_predictions, read_table
from tests.llm.corpus import make_documents_df, make_df, prose, with_extra_columns
from tests.support.compare import rows_of

LABELLED_DOCUMENTS = [
    (i, prose(i, 60, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 30)
]


@pytest.fixture(scope="module")
def classifier(spark):
    labelled_df = make_df(spark, "documents", LABELLED_DOCUMENTS)
    return train_language_classifier(labelled_df, max_examples=45, steps=150)


def collect_predictions(spark, classifier, texts):
    predictions_df = identify_languages(make_documents_df(spark, texts), classifier)
    return rows_of(predictions_df.orderBy("doc_id"), "lang_pred", "score")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(param.astype(float) for param in ByteNetwork.untrained(3, rng))
    )
    texts = [b"the weather", "schön grün".encode()]
    classes = np.array([0, 2])

    def loss(weights):
        return -np.log(ByteNetwork(*weights).classify(texts)[[0, 1], classes]).mean()

    for i, gradient in enumerate(network.gradients(split_into_windows(texts), classes)):
        perturbed = list(network)
        perturbed[i] = network[i] + 1e-7 * gradient
        assert (loss(perturbed) - loss(network)) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    held_out_df = (
        language_predictions(spark, sample_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.98


def test_prediction_uses_full_text(spark, classifier):
    text = prose(1, 5000, "en") + prose(2, 200_000, "de")
    ((language, score),) = collect_predictions(spark, classifier, [text])
    assert language == "de" and 0.9 < score < 0.99


def test_texts_without_letters_are_undetermined(spark, classifier):
    *without_letters, with_letter = collect_predictions(
        spark, classifier, [None, "", " \n", "12 + 3 🙂", "漢"]
    )
    assert without_letters == [("und", 0.0)] * 4
    assert with_letter[0] in classifier.languages and 0 < with_letter[1] <= 1


def test_predicts_undetermined_without_usable_training_examples(spark):
    training_df = make_df(
        spark, "documents", [(1, prose(1), None), (2, None, "en"), (3, "7", "de")]
    )
    assert collect_predictions(
        spark, train_language_classifier(training_df), ["text"]
    ) == [("und", 0.0)]


def test_training_is_invariant_to_order_partitioning_and_duplicates(spark, classifier):
    training_df = make_df(
        spark, "documents", LABELLED_DOCUMENTS[::-1] + LABELLED_DOCUMENTS[:2] * 40
    ).repartition(5)
    retrained = train_language_classifier(training_df, max_examples=45, steps=150)
    assert all(map(np.array_equal, retrained.network, classifier.network))


def test_overwrites_output_columns_and_preserves_others(spark, classifier):
    docs_df = with_extra_columns(
        make_documents_df(spark, [prose(7)]), "score", "answer", "row"
    )
    (row,) = identify_languages(docs_df, classifier).collect()
    assert (row.lang_pred, row.answer, row.row) == (
        "en",
        "answer",
        "row",
    ) and row.score > 0.5
