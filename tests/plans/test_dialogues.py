import json
import math
import random
import unicodedata
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fitloom.plans import dialogues
from tests.support import fit_reference_logistic, runs_job


def reference_term_counts(text, strip_accents):
    if strip_accents:
        text = "".join(
            char
            for char in unicodedata.normalize("NFKD", text)
            if not unicodedata.combining(char)
        )
    return Counter(word for word in text.split(" ") if len(word) > 1)


def features(texts, training_ids, use_tfidf, max_df=math.inf):
    counts = {
        key: reference_term_counts(text, use_tfidf)
        for key, (_, text, _) in texts.items()
    }
    doc_freq = Counter(term for key in training_ids for term in counts[key])
    filtered = {
        key: {term: n for term, n in tf.items() if 3 <= doc_freq[term] <= max_df}
        for key, tf in counts.items()
    }
    if not use_tfidf:
        return filtered
    tfidf = {
        key: {
            t: n * (math.log((1 + len(training_ids)) / (1 + doc_freq[t])) + 1)
            for t, n in tf.items()
        }
        for key, tf in filtered.items()
    }
    return {
        key: {term: w / math.hypot(*vec.values()) for term, w in vec.items()}
        for key, vec in tfidf.items()
    }


@runs_job(dialogues.genre_vector_classifier, on="large_tables")
def test_learned_vectors_predict_held_out_genres(ran):
    result = pd.DataFrame(ran.rows, columns=ran.columns)
    train, holdout = (result[result.role == role] for role in ("fit", "holdout"))
    vectors = np.stack(result.doc_vector)
    assert vectors.shape[1] == 100 and np.isfinite(vectors).all()
    assert (
        holdout.role_accuracy.iloc[0]
        > (holdout.label == train.label.mode()[0]).mean() + 0.1
    )
    classes, predict_proba = fit_reference_logistic(
        np.stack(train.doc_vector), list(train.label), penalty=1e-5
    )
    assert (
        np.array(classes)[predict_proba(vectors).argmax(axis=1)] == result.predicted
    ).mean() > 0.99
