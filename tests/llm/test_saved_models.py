import numpy as np

from fitloom.llm.decision_list import DecisionList
from fitloom.llm.language_model import LanguageModel
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_graded_corpus
from tests.support import assert_rows


def test_decision_list_save_and_load_preserves_rules(spark, out):
    width, height = np.random.default_rng(0).random((2, 500))
    rules = DecisionList.learn(
        {"width": width, "height": height},
        (width < 0.9) & ((width > 0.3) | (height > 0.5)),
    )
    rules.save(spark, out)
    assert len(rules.rules) > 1 and DecisionList.load(spark, out) == rules


def test_language_model_save_and_load_preserves_scores_on_unseen_texts(spark, out):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        *(row[:2] for row in make_graded_corpus(40)),
    ]
    model = LanguageModel.fit(documents(spark, rows[:30]))
    test_df = documents(spark, rows[30:])
    model.save(spark, out)
    assert_rows(
        LanguageModel.load(spark, out).score(test_df), model.score(test_df).collect()
    )
