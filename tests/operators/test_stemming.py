import random
import re
from collections import Counter

import pytest

from fitloom.arrow import create_local_df
from fitloom.operators.text.porter import porter_rules
from fitloom.operators.text.stemming import (
    CASCADE_SCHEMA,
    Stemmer,
    SuffixCascade,
    replace_terms,
    derive_suffix_rules,
)
from tests.support import assert_rows

# English word>stem pairs, mostly examples from Porter's paper. Each stem was derived by applying all steps by hand.
ENGLISH_STEMS = """
    caresses>caress ponies>poni ties>ti caress>caress cats>cat feed>feed agreed>agre plastered>plaster bled>bled
    motoring>motor sing>sing conflated>conflat troubled>troubl sized>size hopping>hop tanned>tan falling>fall
    hissing>hiss fizzed>fizz failing>fail filing>file happy>happi sky>sky toy>toi syzygy>syzygi relational>relat
    conditional>condit rational>ration hopefulness>hope electrical>electr adoption>adopt opinion>opinion
    replacement>replac agreement>agreement probate>probat rate>rate cease>ceas controlling>control roll>roll
    generalizations>gener oscillators>oscil egg>egg hop>hop as>as
"""


@pytest.mark.parametrize("layout", ["many_tasks", "nothing_is_small"])
def test_stemmer_with_large_rule_set_matches_reference(spark, request, layout):
    request.getfixturevalue(layout)
    rng = random.Random(0)

    def random_word(min_length, max_length):
        return "".join(rng.choices("abeé😀", k=rng.randint(min_length, max_length)))

    rules = [(random_word(3, 7), random_word(0, 2)) for _ in range(3000)] + [
        ("b", None),
        ("", "x"),
        (None, "x"),
    ]
    rules = [rule for rule in rules if not (rule[0] or "").endswith("ae")]
    lemmas = [(random_word(2, 4), random_word(1, 3)) for _ in range(60)] + [
        ("a", None),
        (None, "a"),
    ]
    docs = [[random_word(1, 11) for _ in range(rng.randrange(12))] for _ in range(200)]
    docs += [None, [], ["", None, "a" * 100_000 + "b"], ["aaab"] * 600]

    def reference_stem(term):
        if candidates := [lemma for word, lemma in lemmas if word == term and lemma]:
            return "lemma", None, min(candidates)
        matches = [
            (-len(suffix), suffix, repl or "")
            for suffix, repl in rules
            if suffix and term[3:].endswith(suffix)
        ]
        for _, suffix, repl in sorted(matches)[:1]:
            return "suffix", suffix, term.removesuffix(suffix) + repl
        return "none", None, term

    counts = Counter(term for doc in docs for term in doc or [] if term is not None)
    expected = {term: reference_stem(term) for term in counts}
    stemmer = Stemmer(
        create_local_df(spark, lemmas, "word string, lemma string"),
        create_local_df(spark, rules, "suffix string, replacement string"),
    )
    docs_df = create_local_df(spark, enumerate(docs), "id int, tokens array<string>")
    forms = stemmer.base_forms(docs_df, "tokens")
    assert {method for method, *_ in expected.values()} == {"lemma", "suffix", "none"}
    assert_rows(forms, [(term, n, *expected[term]) for term, n in counts.items()])
    stemmed_docs = (
        [expected[term][2] for term in doc or [] if term is not None] for doc in docs
    )
    assert_rows(
        replace_terms(docs_df, ["id"], "tokens", forms), enumerate(stemmed_docs)
    )


def test_derives_suffix_rules_from_lemma_pairs(spark):
    pairs = [
        ("tries", "try"),
        ("dies", "die"),
        ("went", "go"),
        ("a", "a"),
        ("ab", "abc"),
        ("x", None),
    ]
    rules = derive_suffix_rules(
        create_local_df(spark, pairs, "word string, lemma string")
    )
    assert dict(rules.collect()) == {
        "ries": "ry",
        "ies": "ie",
        "es": "e",
        "s": "",
        "b": "bc",
    }


def test_reloaded_porter_stemmer_returns_expected_stems_in_one_shuffle(spark, out):
    expected = dict(pair.split(">") for pair in ENGLISH_STEMS.split())
    expected["ab" * 100_000 + "ions"] = "ab" * 100_000 + "ion"
    SuffixCascade(porter_rules(spark)).save(out)
    forms = SuffixCascade.load(out).base_forms(
        create_local_df(spark, [[list(expected)]], "tokens array<string>"), "tokens"
    )
    assert (
        forms._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    rows_by_term = {row.term: row for row in forms.collect()}
    assert {term: row.base_form for term, row in rows_by_term.items()} == expected
    assert (
        rows_by_term["generalizations"].steps == [1, 5, 6, 7]
        and rows_by_term["sing"].steps == []
    )


@pytest.mark.parametrize("layout", ["many_tasks", "nothing_is_small"])
def test_suffix_cascade_matches_reference(spark, request, layout):
    request.getfixturevalue(layout)
    rng = random.Random(0)

    def random_word(min_length, max_length):
        return "".join(rng.choices("abé😀", k=rng.randint(min_length, max_length)))

    def random_rule_fields():
        return (
            rng.choice([None, random_word(1, 2)]),
            rng.choice([None, "^..", "[ab]$"]),
            rng.choice([None, None, -1]),
        )

    rules = {
        (rng.choice([-1, 5]), random_word(0, 5)): random_rule_fields()
        for _ in range(400)
    }
    docs = [[random_word(0, 9) for _ in range(10)] for _ in range(200)] + [
        None,
        [],
        [None],
        ["abab"] * 1000,
    ]

    def reference_stem(form):
        steps = []
        for step in (-1, 5) if len(form) >= 2 else ():
            for stem, suffix in [
                (form[:i], form[i:])
                for i in range(len(form) + 1)
                if (step, form[i:]) in rules
            ][:1]:
                repl, condition, required_step = rules[step, suffix]
                if re.search(condition or "", stem) and required_step in (
                    None,
                    *steps[-1:],
                ):
                    form, steps = stem + (repl or ""), [*steps, step]
        return form, steps

    rows = [(*key, *fields) for key, fields in rules.items()] * 2
    rows += [(None, "a", "x", None, None), (7, None, "x", None, None)]
    cascade = SuffixCascade(create_local_df(spark, rows, CASCADE_SCHEMA), min_length=2)
    counts = Counter(term for doc in docs for term in doc or [] if term is not None)
    expected = [(term, n, *reference_stem(term)) for term, n in counts.items()]
    assert {tuple(row[-1]) for row in expected} == {(), (-1,), (5,), (-1, 5)}
    assert_rows(
        cascade.base_forms(
            create_local_df(spark, zip(docs), "tokens array<string>"), "tokens"
        ),
        expected,
    )


def test_rejects_conflicting_rules_in_same_step(spark):
    rules = create_local_df(
        spark, [(1, "s", "", None, None), (1, "s", "z", None, None)], CASCADE_SCHEMA
    )
    with pytest.raises(ValueError, match="several rules"):
        SuffixCascade(rules).base_forms(
            create_local_df(spark, [], "tokens array<string>"), "tokens"
        )
