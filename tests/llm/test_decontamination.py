"""Test detection of benchmark leaks, both verbatim and with different slot values. All questions here are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from leadmill.llm import decontamination
from leadmill.llm.decontamination import LeakRules, find_benchmark_leaks
from leadmill.llm.queries import benchmark_decontamination
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    collect_checked_results,
    sample_rows,
    words,
)

QUESTION = "{0} walks {2} {4} to meet {1}, and then {0} and {1} walk {3} {4} back. How far does {0} walk in all?"
ITEMS = [
    (1, QUESTION.format("Ana", "Ben", 3, "4.5", "km")),
    (2, generate_text(2, 40)),
    (2, generate_text(2, 40)),
    (3, "Name the tallest okapi alive."),
    (4, "12 + 7 + 30 + 41 + 5 + 66 + 8 + 19 = 188"),
    (None, generate_text(5, 20)),
    (6, None),
    (7, "?!"),
]
CLEAN_RESULT = False, (), False
CASES = [
    (QUESTION.format("Ana", "Ben", 3, "4.5", "km"), (True, (1,), False)),
    (QUESTION.format("Ana", "Ben", 3, "4.5", "km").upper(), (True, (1,), False)),
    (QUESTION.format("Ana", "Ben", 3, "4.5", "km").title(), (True, (1,), False)),
    (
        QUESTION.format("ana", "ben", 8, "1,200", "km").lower().replace(" ", "\n "),
        (True, (1,), True),
    ),
    (QUESTION.format("Zoë", "Kim", "seven", 12, "miles"), (True, (1,), True)),
    (QUESTION.format("Kim", "Kim", 7, 12, "miles"), CLEAN_RESULT),
    (
        "Zoë walks 7 miles to meet Kim, and then Lee and Max walk 2 hours back. How far does Sam walk in all?",
        CLEAN_RESULT,
    ),
    (QUESTION.format(9, 11, "Zoë", "Kim", "miles"), CLEAN_RESULT),
    (" ".join(words(2, 40)[10:23]), (True, (2,), False)),
    (" ".join(words(2, 40)[10:22]), CLEAN_RESULT),
    (f"{generate_text(2, 40)} name the tallest okapi alive", (True, (2, 3), False)),
    ("Name the tallest okapi.", CLEAN_RESULT),
    ("12+7+30+41+5+66+8+19=188", (True, (4,), False)),
    ("1 2 3 4 5 6 7 8 9 10 11 12", CLEAN_RESULT),
    (generate_text(5, 20), (True, (), False)),
    (f"{generate_text(8, 50_000)} {generate_text(2, 40)}", (True, (2,), False)),
]


def make_benchmark(spark, items):
    return documents(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    "rules",
    [LeakRules(), LeakRules(broadcast_windows=0)],
    ids=["broadcast", "shuffled"],
)
def test_classifies_leaks_near_misses_and_edge_cases(spark, rules):
    rows = [
        (i, f"{generate_text(100 + i, 20)} {text} {generate_text(200 + i, 20)}")
        for i, (text, _) in enumerate(CASES)
    ]
    expected = [(i, *result) for i, (_, result) in enumerate(CASES)]
    rows += [rows[0], (None, rows[0][1]), (0, generate_text(9, 30)), *edge_case_rows()]
    expected += [
        expected[0],
        (None, *CASES[0][1]),
        (0, *CLEAN_RESULT),
        *((doc_id, *CLEAN_RESULT) for doc_id, _ in edge_case_rows()),
    ]
    results = find_benchmark_leaks(
        documents(spark, rows), make_benchmark(spark, ITEMS), rules
    ).collect()
    actual = (
        (row.doc_id, row.contaminated, tuple(row.item_ids), row.reparameterised)
        for row in results
    )
    assert Counter(actual) == Counter(expected)


def detect_leaks(spark, items, texts):
    """Embed each text in filler words and return its ``(matched_tokens, reparameterised)`` result, keyed by text."""
    rows = [
        (i, f"{generate_text(100 + i, 20)} {text} {generate_text(200 + i, 20)}")
        for i, text in enumerate(texts)
    ]
    results = find_benchmark_leaks(
        documents(spark, rows), make_benchmark(spark, list(enumerate(items)))
    ).collect()
    return {
        texts[row.doc_id]: (row.matched_tokens, row.reparameterised) for row in results
    }


def test_detects_reparameterised_questions_with_many_slots(spark):
    def format_numbers(start):
        return ", ".join(map(str, range(start, start + 20)))

    race_question = "{} runs {} km in {} minutes and {} runs {} km in {} minutes. Who is faster?".format
    items = [
        race_question("Ana", 5, 30, "Ben", 8, 50),
        f"Find the mean of {format_numbers(1)}.",
        f"{format_numbers(30)}: what comes next?",
    ]
    cases = {
        race_question("Kim", 7, 40, "Lee", 9, 55): (18, True),
        race_question("Kim", 7, 40, "Kim", 9, 55): (0, False),
        f"Find the mean of {format_numbers(100)}.": (24, True),
        f"{format_numbers(100)}: what comes next?": (23, True),
        f"a table of {format_numbers(100)}": (0, False),
    }
    assert detect_leaks(spark, items, list(cases)) == cases


def test_variable_length_values_and_inserted_words_do_not_split_match(spark):
    sheep_question = "A farmer sold some of his sheep and has {} left in the field. How many did he sell?".format
    pears_question = (
        "{0} buys {1} pears and gives {2} to her friend. How many has {0} left?".format
    )
    cases = {
        sheep_question("twenty five"): (19, True),
        sheep_question("one hundred and twenty-five"): (19, True),
        sheep_question("only 12"): (19, False),
        sheep_question(12).replace("sheep", "sheep yesterday"): (19, False),
        sheep_question(30).replace("field", "big green field"): (19, True),
        sheep_question(12).replace("has ", ""): (18, False),
        pears_question("Ana", 9, "thirty one"): (15, True),
        "Quiz " + pears_question("Mary Jane", "forty two", 3): (18, False),
        QUESTION.format("Mary Jane", "Kim", "twenty five", 12, "miles"): (23, True),
        QUESTION.format("Mary Jane", "Mary Jane", "twenty five", 12, "miles"): (
            0,
            False,
        ),
        sheep_question(f"12 {generate_text(1, 200)}"): (0, False),
        "A farmer sold some of his sheep and has " * 3: (0, False),
    }
    assert (
        detect_leaks(
            spark,
            [
                sheep_question(12),
                pears_question("Mary Jane", "forty two", 3),
                ITEMS[0][1],
            ],
            list(cases),
        )
        == cases
    )


def test_ignores_shared_boilerplate_without_join_fanout_but_detects_copies(
    spark, monkeypatch
):
    def spy_partial_leaks(alignments_df, *args):
        alignment_counts.append(alignments_df.count())
        return original_partial_leaks(alignments_df, *args)

    alignment_counts = []
    original_partial_leaks = decontamination._partial_leaks
    monkeypatch.setattr(decontamination, "_partial_leaks", spy_partial_leaks)
    instruction = "Read the following question carefully and reply with nothing but the letter of the correct answer."
    addition_question = (instruction + " What is {} plus {}?").format
    items = [
        f"{instruction} {generate_text(seed, 3 + seed % 20)}" for seed in range(200)
    ]
    items += [addition_question(number, number + 1) for number in range(200)]
    copy_cases = {
        items[20]: ((20,), 19, False),
        items[39].title(): ((39,), 38, False),
        generate_text(19, 22): ((19,), 22, False),
        items[207]: ((207,), 21, False),
        addition_question(1000, 5): (tuple(range(200, 400)), 21, True),
        addition_question(5, 5): ((), 0, False),
    }
    cases = {
        f"{generate_text(seed, 30)}. {instruction} {generate_text(seed + 400, 30)}": (
            (),
            0,
            False,
        )
        for seed in range(1000, 1400)
    }
    cases |= copy_cases
    result_df = find_benchmark_leaks(
        documents(spark, list(enumerate(cases))),
        make_benchmark(spark, list(enumerate(items))),
    )
    actual = {
        row.text: (tuple(row.item_ids), row.matched_tokens, row.reparameterised)
        for row in result_df.collect()
    }
    assert actual == cases and alignment_counts[0] < 2 * len(cases)


SLOT_VALUES = {
    "name": ("Ana Ben Cara".split(), "Kim Lee Max Zoë".split()),
    "number": ("3 12 seven".split(), "5 4.5 1,200 nine".split()),
    "unit": ("km hours kg".split(), "miles days cups %".split()),
}


def matches_item_template(text, item):
    """Return whether any word window in the text matches the item's template with a one-to-one mapping of slot values."""
    slot_types = {
        value: slot_type
        for slot_type, pools in SLOT_VALUES.items()
        for pool in pools
        for value in pool
    }
    item_words = item.split()
    text_words = text.split()
    for window in (
        text_words[start : start + len(item_words)] for start in range(len(text_words))
    ):
        if [slot_types.get(word, word) for word in item_words] == [
            slot_types.get(word, word) for word in window
        ]:
            pairs = set(zip(item_words, window))
            if len(pairs) == len(set(item_words)) == len(set(window)):
                return True
    return False


def test_randomly_reparameterised_items_match_reference_matcher(spark):
    rng, items, texts = random.Random(4), [], []
    for seed in range(40):
        slot_types = rng.choices(list(SLOT_VALUES), k=rng.randint(2, 7))
        template = " ".join(
            f"{generate_text(100 * seed + i, rng.randint(2, 5))} {{}}"
            for i in range(len(slot_types))
        )
        slots = [
            (slot_type, rng.choice(SLOT_VALUES[slot_type][0]))
            for slot_type in slot_types
        ]
        items.append(template.format(*(value for _, value in slots)))
        for is_consistent in (True, False) * 3:
            replacements = {
                (slot_type, value): rng.choice(SLOT_VALUES[slot_type][1])
                for slot_type, value in slots
            }
            new_values = (
                (
                    replacements[slot_type, value]
                    if is_consistent
                    else rng.choice(SLOT_VALUES[slot_type][1])
                )
                for slot_type, value in slots
            )
            texts.append(
                f"{generate_text(9000 + len(texts), 10)} {template.format(*new_values)} {generate_text(5000 + seed, 10)}"
            )
    result_df = find_benchmark_leaks(
        documents(spark, list(enumerate(texts))),
        make_benchmark(spark, list(enumerate(items))),
    )
    expected = {
        doc_id: [
            item_id
            for item_id, item in enumerate(items)
            if matches_item_template(text, item)
        ]
        for doc_id, text in enumerate(texts)
    }
    assert {row.doc_id: row.item_ids for row in result_df.collect()} == expected
    assert 60 < sum(map(len, expected.values())) < 200


def test_handles_empty_inputs(spark):
    assert not collect_checked_results(
        find_benchmark_leaks(documents(spark, []), make_benchmark(spark, ITEMS)),
        "contaminated",
    )
    result_df = find_benchmark_leaks(
        documents(spark, [(1, generate_text(2, 40))]), make_benchmark(spark, [])
    )
    assert collect_checked_results(result_df, "contaminated", "matched_tokens") == {
        (False, 0): 1
    }


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, data_dir
):
    folder = str(data_dir / "sf0.01")
    items = [text.lower() for (text,) in sample_rows(folder, "benchmark", "text")]
    rows = sample_rows(folder, "documents", "doc_id", "text")
    expected_ids = {
        doc_id for doc_id, text in rows if any(item in text.lower() for item in items)
    }
    contaminated_rows = (
        benchmark_decontamination(spark, folder).filter("contaminated").collect()
    )
    assert expected_ids and {row.doc_id for row in contaminated_rows} == expected_ids
