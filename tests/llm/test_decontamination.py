import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import create_docs_df, edge_case_rows, random_text
from tests.support import rows_of, table
from tillroll.llm.decontamination import drop_contaminated, find_contamination
from tillroll.llm.slots import Template

ITEMS_SCHEMA = "item_id long, text string"
# Synthetic benchmark.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market with {1} and buys {3} red apples there. "
    "On the way home {5} gives half of the apples away. How many apples are left?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format("Tom", "Anna", 3, 12, "miles", "Tom")
BENCHMARK = [
    (7, BENCHMARK_QUESTION),
    (8, BENCHMARK_QUESTION),
    (9, "name the largest moon of the ninth planet"),
    (10, "yes or no"),
    (11, None),
    (
        12,
        "Red, Green, Blue, Black, White, Pink, Grey, Brown, Gold, Teal, Lime, Navy, Plum, Rust",
    ),
    (13, "?"),
]

# Synthetic questions with slots for people (P), numbers (N), distances (D) and times (T).
TEMPLATES = [
    "{P1} ran {N1} {D1} in {N2} {T1} and {P2} ran {N3} {D1} in {N4} {T1}",
    "What is {N1} times {N2}?",
    "Divide {N1} by {N2}.",
    "A train covers {N1} {D1} in {N2} {T1}. How far does it go in {N3} {T1} at that speed?",
    "{P1} has {N1} marbles. {he} gives {N2} to {P2}. How many marbles does {P1} have now?",
    "Convert {N1} {D1} to {D2}.",
    "{P1} is {N1} {T1} older than {P2}, who is twice as old as {P3}. How old is {P1}?",
    "What comes next: {N1}, {N2}, {N3}, {N4}, {N5}, {N6}, {N7}, {N8}, {N9}, {N10}, {N11}, {N12}?",
    "A rope of {N1} {D1} is cut into {N2} equal pieces. How many {D2} long is each piece?",
    "If {P1} paints a fence in {N1} {T1} and {P2} in {N2} {T2}, how long do both need together?",
]
# Fictional names and value formats. Some are in no word list, or in the wrong one.
SLOT_VALUES = {
    "P": "Émile,Priya,Mary Ann,Jean-Luc,O'Brien,Dr. Okafor,Lena van Dijk,McCoy,Will,Miles,J. Ito"
    ",Wei Ling Tan,Mrs Patel,Ahmed,Søren,Zoë,Kwame,Yuki,Ana Lima,Noor,Olga,Ravi,Mr. Cho,An",
    "N": "4,19,2.5,1200,3/4,twenty-five,one hundred and six,seventeen,0.125,two thousand,88,7 000"
    ",forty,6,61,73,305,9.99,eleven,ninety nine,512,37,58,144,15,21,230,990,three point one,42",
    "D": "km,kilometres,kilometers,metres,m,cm,millimetres,feet,ft,yards,inches,mi,Miles,nanometers"
    ",micrometres,mm,foot,meter,centimetres,furlongs",
    "T": "minutes,min,hours,h,hrs,seconds,s,ms,milliseconds,days,weeks,months,years,decades,hour"
    ",day,week,microseconds,sec,fortnights",
}


def filled(template, values):
    return re.sub(
        r"\{(\w)(\d+)\}", lambda slot: values[slot[1]][int(slot[2])], template
    )


def test_detects_only_copies_and_consistent_variants(spark):
    texts = {
        1: BENCHMARK_QUESTION,
        2: "!! ".join(BENCHMARK_QUESTION.upper().split()),
        3: QUESTION_TEMPLATE.format("Émile", "Priya", "2.5", "forty", "km", "Émile"),
        4: "Name the largest moon of the ninth planet?",
        5: " ".join(BENCHMARK_QUESTION.split()[4:17]),
        6: "yes or no",
        7: QUESTION_TEMPLATE.format(
            "Dr. Ana Lima", "Jo", "twenty-five", 120, "kilometres", "Lima"
        ),
        20: QUESTION_TEMPLATE.format("Émile", "Priya", 4, 10, "km", "Priya"),
        21: QUESTION_TEMPLATE.format("Émile", "Émile", 4, 10, "km", "Émile"),
        22: " ".join(BENCHMARK_QUESTION.split()[4:16]),
        23: "yes or not",
        24: random_text(24, 30).title().replace(" ", ", "),
        25: QUESTION_TEMPLATE.format("Émile", "Priya", 4, 10, "km", "Zoë"),
    }
    rows = [
        (n, f"{random_text(n, 40)} Priya said: “{text}” {random_text(-n, 9)}")
        for n, text in texts.items()
    ]
    docs = create_docs_df(
        spark,
        [
            *rows,
            rows[0],
            (3, rows[-1][1]),
            (None, BENCHMARK_QUESTION),
            *edge_case_rows(),
        ],
    )
    benchmark_df = table(spark, BENCHMARK, ITEMS_SCHEMA)
    n_windows = len(BENCHMARK_QUESTION.split()) - 12
    assert rows_of(find_contamination(docs, benchmark_df)) == [
        (1, 7, n_windows, True),
        (2, 7, n_windows, True),
        (3, 7, n_windows, False),
        (4, 9, 1, True),
        (5, 7, 1, True),
        (6, 10, 1, True),
        (7, 7, n_windows, False),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert rows_of(clean_df) == rows_of(docs.filter("doc_id IS NULL OR doc_id >= 20"))


@pytest.mark.parametrize(
    "text, types",
    [
        ("two hundred and forty-one miles per hour", "#u"),
        ("Mr. J. van Dijk's 3rd try at 2:30", "Nw#ww#"),
        ("60 km/h, 5, 6 and 7 m", "#u##w#u"),
        ("ask Anna. Miles knows 40 degrees Celsius", "wNNw#u"),
        ("Question\nTom's", "NNw"),
    ],
)
def test_multi_token_values_fill_one_slot(text, types):
    parsed = Template.of(pa.array(["9", text, "Zoë", ""]))
    assert "".join("w#Nu"[slot_type] for slot_type in parsed.types[1:-1]) == types


def test_recall_on_variants_and_false_positives_on_shuffled_words(spark):
    base_values = {
        "P": ["", "Tom", "Anna", "Bob"],
        "N": list(map(str, range(100, 113))),
    }
    base_values |= {"D": ["", "miles", "yards"], "T": ["", "hours", "days"]}
    items = [
        (n, filled(text, base_values).format(he="He"))
        for n, text in enumerate(TEMPLATES)
    ]
    rng, rows = random.Random(0), []
    for n in range(1000):
        values = {
            slot_type: rng.sample(options.split(","), 13)
            for slot_type, options in SLOT_VALUES.items()
        }
        variant = filled(TEMPLATES[n % 10], values).format(he=rng.choice(["He", "She"]))
        # A clean document has the variant's words and values, shuffled with as many random words.
        words = variant.split() + random_text(n, len(variant.split())).split()
        clean_text = " ".join(rng.sample(words, len(words)))
        rows += [
            (n, f"{random_text(n, 20)}.\n{variant} {random_text(-n, 20)}"),
            (1000 + n, clean_text),
        ]
    matches = find_contamination(
        create_docs_df(spark, rows), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    true_positives = [
        row for row in matches if row.doc_id < 1000 and row.item_id == row.doc_id % 10
    ]
    print(
        f"recall {len(true_positives) / 1000}, false positives {(len(matches) - len(true_positives)) / 1000}"
    )
    assert len(true_positives) >= 900 and len(matches) - len(true_positives) <= 2


# More synthetic questions and values, adding weights (W), volumes (V) and currencies (C).
OTHER_TEMPLATES = [
    "{P1} pays {N1} {C1} for {N2} {W1} of rice. What would {P2} pay for {N3} {W1}?",
    "A tank holds {N1} {V1} and leaks {N2} {V1} every {N3} {T1}. When is it empty?",
    "Find the greatest common divisor of {N1} and {N2}.",
    "{P1} lends {P2} {N1} {C1} at {N2}% interest. How much does {P2} owe after {N3} {T1}?",
    "A recipe for {N1} people needs {N2} {W1} of flour and {N3} {V1} of milk. Scale it for {N4}.",
    "Solve for x: {N1}x + {N2} = {N3}",
    "The mean of {N1}, {N2} and a third number is {N3}. What is the third number?",
    "{P1}, {P2} and {P3} share {N1} {C1} in the ratio {N2} to {N3} to {N4}. What is {P2}'s share?",
    "A crate weighs {N1} {W1} when full and {N2} {W1} when half full. What does it weigh empty?",
    "After {N1} {T1} of saving, {P1} had {N2} {C1}, which is {N3} more than {P2} had.",
]
OTHER_SLOT_VALUES = {
    "P": "Fatima,Diego,Anne-Marie,Prof. Adeyemi,Björn,Li Na,D'Arcy,Oluwaseun,Grace,Hiro Sato,Ms Roy"
    ",Carlos de Souza,Ingrid,Mark,Nguyen Van Anh,Chloé,T. Berg,Ivan,Amara,MacLeod",
    "N": "7,13,48,0.6,1500,27,thirty,sixty-four,five hundred,3.75,1/2,82,640,nine,11,2048,56,19.5",
    "W": "kg,kilograms,grams,g,lb,ounces,oz,tonnes,mg,kilos",
    "V": "litres,liters,ml,L,gallons,cups,pints,millilitres,quarts,cubic metres",
    "C": "euros,pounds,yen,rupees,pesos,USD,francs,cents,dinars,yuan",
    "T": "minutes,seconds,weeks,months,years,days,hrs,min",
}


def test_recall_on_other_topics_and_no_false_positives_on_unrelated_questions(spark):
    base_values = {
        "P": ["", "Tom", "Anna", "Bob"],
        "N": list(map(str, range(100, 105))),
    }
    base_values |= {
        "W": ["", "pounds"],
        "V": ["", "litres"],
        "C": ["", "dollars"],
        "T": ["", "hours"],
    }
    items = [(n, filled(text, base_values)) for n, text in enumerate(OTHER_TEMPLATES)]
    rng, rows = random.Random(2), []
    for n in range(2000):
        templates, choices = (
            (OTHER_TEMPLATES, OTHER_SLOT_VALUES)
            if n < 1000
            else (TEMPLATES, SLOT_VALUES)
        )
        options = {
            slot_type: csv_values.split(",")
            for slot_type, csv_values in choices.items()
        }
        values = {
            slot_type: rng.sample(candidates, len(candidates))
            for slot_type, candidates in options.items()
        }
        variant = filled(templates[n % 10], values).format(he="She")
        rows.append((n, f"{random_text(n, 20)}.\n{variant} {random_text(-n, 20)}"))
    matches = find_contamination(
        create_docs_df(spark, rows), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    true_positives = [
        row for row in matches if row.doc_id < 1000 and row.item_id == row.doc_id % 10
    ]
    print(
        f"recall {len(true_positives) / 1000}, false positives {(len(matches) - len(true_positives)) / 1000}"
    )
    assert len(true_positives) >= 900 and len(matches) == len(true_positives)


def random_symbols(rng, length):
    """Generate random (slot type, token) pairs; ordinary words have an empty slot type."""
    choices = {
        "": ("red", "box"),
        "#": "123",
        "N": ("Ada", "Bo", "Cy"),
        "u": ("km", "kg"),
    }
    slot_types = rng.choices(list(choices), [3, 2, 2, 1], k=length)
    return [(slot_type, rng.choice(choices[slot_type])) for slot_type in slot_types]


def to_template(window):
    for literal_types in (("",), ("", "N"), ("", "N", "u"), ("", "N", "u", "#")):
        if sum(slot_type in literal_types for slot_type, _ in window) >= 2:
            break
    return [
        token if slot_type in literal_types else slot_type
        for slot_type, token in window
    ]


def brute_force_matches(doc, item, window_size):
    """Return the start offsets of document windows matching the item, and whether any is exact."""
    length = min(window_size, len(item))
    starts = set()
    verbatim = False
    for shift in range(-len(item), len(doc)):
        item_offsets = [
            n
            for n in range(len(item) - length + 1)
            if 0 <= n + shift <= len(doc) - length
        ]
        pairs = {
            n + shift: (item[n:][:length], doc[n + shift :][:length])
            for n in item_offsets
        }
        exact_matches = {start for start, (a, b) in pairs.items() if a == b}
        template_matches = {
            start for start, (a, b) in pairs.items() if to_template(a) == to_template(b)
        }
        bindings = {pair for start in template_matches for pair in zip(*pairs[start])}
        conflicts = (
            a == b or (x == y and x[0] == "N")
            for (a, x), (b, y) in combinations(bindings, 2)
        )
        starts |= exact_matches if any(conflicts) else template_matches
        verbatim |= bool(exact_matches)
    return starts, verbatim


def test_random_slots_and_truncated_copies_match_brute_force(spark):
    rng = random.Random(1)
    items = [random_symbols(rng, length) for length in (3, 4, 6, 7, 9, 12, 16, 20)]
    docs = []
    for _ in range(400):
        item = rng.choice(items)[rng.randrange(3) :]
        replacements = dict(random_symbols(rng, 9))
        variant = [
            (k, replacements.get(k, t) if k and rng.random() < 0.3 else t)
            for k, t in item
        ]
        docs.append(
            random_symbols(rng, rng.randrange(9)) + variant + random_symbols(rng, 4)
        )

    expected = []
    for doc_id, doc in enumerate(docs):
        starts, verbatim = zip(*(brute_force_matches(doc, item, 7) for item in items))
        if any(starts):
            first_item_id = [bool(item_starts) for item_starts in starts].index(True)
            expected.append(
                (doc_id, first_item_id, len(set().union(*starts)), any(verbatim))
            )

    def to_text_rows(sequences):
        return [
            (n, ", ".join(token for _, token in symbols))
            for n, symbols in enumerate(sequences)
        ]

    benchmark_df = table(spark, to_text_rows(items), ITEMS_SCHEMA)
    assert (
        rows_of(
            find_contamination(
                create_docs_df(spark, to_text_rows(docs)), benchmark_df, 7
            )
        )
        == expected
    )
    assert 10 < sum(not verbatim for *_, verbatim in expected) < len(expected) < 300


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        find_contamination(
            create_docs_df(spark, edge_case_rows()), table(spark, [], ITEMS_SCHEMA)
        ).collect()
        == []
    )
