"""Parse texts into templates in which numbers, names and units are typed slots.

Tokens are runs of letters or runs of digits; case, punctuation and whitespace are ignored.
Multi-token expressions, such as "twenty-five", "Mary Ann" or "miles per hour", fill one slot.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import to_numpy_mask
from tillroll.llm.words import (
    DIGITS,
    LETTERS,
    Words,
    build_byte_class_table,
    combine_hashes,
    hash_strings,
    to_byte_buffer,
    extract_substrings,
    replace_non_ascii_punctuation,
)

WORD, NUMBER, NAME, UNIT = range(4)

# English number words, and the irregular ordinals that are not formed by appending "th".
_BELOW_TWENTY = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen""".split()
)
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = "dozen hundred thousand million billion trillion".split()
_ORDINALS = "first third fifth eighth ninth twelfth".split()

# Metric prefixes, the units that take them, and other units, each with its abbreviations.
_METRIC_PREFIXES = dict(
    nano="n", micro="µ", milli="m", centi="c", kilo="k", mega="", giga="g", tera="t"
)
_METRIC_UNITS = (
    "metre:m gram:g litre:l second:s watt:w joule:j volt:v byte:b hertz:hz calorie:cal"
)
_OTHER_UNITS = """inch foot:ft:feet yard:yd mile:mi acre hectare ounce:oz pound:lb:lbs ton tonne
    cup pint quart gallon:gal teaspoon:tsp tablespoon:tbsp second:sec minute:min:mins hour:h:hr:hrs
    day week month year:yr decade cent penny:pence dollar:usd euro:eur yen rupee peso franc percent
    degree celsius fahrenheit kelvin radian newton pascal ohm amp ampere mole:mol knot mph kph"""
# Words that introduce the unit of an answer.
_TARGET_UNIT_CUES = "in into many per to".split()
# Words that follow numbers and look like plural nouns, but are not units.
_NON_UNIT_WORDS = "times equals divides does gives makes yields".split()
_MAX_MENTION_TOKENS = 50

# Words that are often capitalised at the start of a sentence, but are not names.
COMMON_WORDS = (
    """a about after all also an and are as at be because before both but by can did do
    does during each every finally find for from given he her his how however i if in is it its last
    later let my next now of on once or our she since so some suppose that the their then there
    these they this to today was we what when where which while who why with yesterday
    you""".split()
)
# Abbreviated titles and name particles.
TITLES = "mr mrs ms dr prof st".split()
NAME_PARTICLES = "al bin da de del der di du la le van von".split()
# Words that vary with the name or number they refer to, keyed by their canonical form.
_AGREEMENT_GROUPS = {"he": "she him her his hers himself herself", "a": "an"}


def _build_number_lookup() -> dict[str, str]:
    """Map each number word to the canonical form used for comparison."""
    cardinals = dict(
        zip(_BELOW_TWENTY + _TENS, map(str, [*range(20), *range(20, 100, 10)]))
    )
    ordinals = [f"{word.replace('ty', 'tie')}th" for word in [*cardinals, *SCALES][4:]]
    return cardinals | {word: word for word in SCALES + _ORDINALS + ordinals}


def _build_unit_lookup() -> dict[str, str]:
    """Map unit names, abbreviations, plurals and American spellings to the canonical unit name."""
    units = [entry.split(":") for entry in _OTHER_UNITS.split()]
    for base_unit, symbol in (entry.split(":") for entry in _METRIC_UNITS.split()):
        units.append([base_unit, symbol])
        for prefix, prefix_symbol in _METRIC_PREFIXES.items():
            units.append(
                [prefix + base_unit, prefix_symbol + symbol]
                if prefix_symbol
                else [prefix + base_unit]
            )
    lookup = {}
    for name, *aliases in units:
        singular = (name, name.replace("tre", "ter"))
        plural = (word + ("es" if word.endswith("ch") else "s") for word in singular)
        lookup |= dict.fromkeys([*singular, *plural, *aliases], name)
    return lookup


NUMBERS = _build_number_lookup()
UNITS = _build_unit_lookup()
CANONICAL_FORMS = {
    word: canonical
    for canonical, variants in _AGREEMENT_GROUPS.items()
    for word in variants.split()
}

_ALPHANUMERIC_CLASSES = build_byte_class_table(LETTERS, DIGITS)


def _tokenize(texts: pa.StringArray) -> Words:
    """Split texts into runs of letters or digits. A "." or "," between digits is part of the run."""
    data, offsets = to_byte_buffer(replace_non_ascii_punctuation(texts))
    byte_classes = np.frombuffer(
        bytearray(data.tobytes().translate(_ALPHANUMERIC_CLASSES)), np.uint8
    )
    separators = np.flatnonzero(byte_classes[:-2] == 2) + 1
    separators = separators[
        (byte_classes[separators + 1] == 2) & np.isin(data[separators], list(b".,"))
    ]
    byte_classes[
        separators[~np.isin(separators, offsets) & ~np.isin(separators + 1, offsets)]
    ] = 2
    return Words.of_kinds(data, offsets, byte_classes)


class _TokenClassifier:
    """Vectorised predicates over a batch of tokens, each evaluated once per distinct token."""

    def __init__(self, tokens: Words):
        self.tokens = tokens
        self.distinct, self.index = tokens.vocabulary()
        self.folded = pc.utf8_lower(self.distinct)
        self.continues = np.ones(len(tokens), bool)
        self.continues[tokens.first[tokens.first < len(tokens)]] = False

    def among(self, words: Collection[str]) -> np.ndarray:
        return to_numpy_mask(pc.is_in(self.folded, pa.array(list(words)))).take(
            self.index
        )

    def after(self, mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & self.continues

    def parted_by(self, pattern: str, mask: np.ndarray) -> np.ndarray:
        """Narrow `mask` to the tokens whose separator from the previous token matches `pattern`."""
        indices, mask = np.flatnonzero(mask), mask.copy()
        separators = extract_substrings(
            self.tokens.data, self.tokens.ends[indices - 1], self.tokens.starts[indices]
        )
        mask[indices] = to_numpy_mask(
            pc.match_substring_regex(separators, f"^(?:{pattern})$")
        )
        return mask

    def counted(self, is_number: np.ndarray) -> np.ndarray:
        """Flag units that no fixed list covers: plurals after a number, and nearby later mentions."""
        looks_plural = pc.match_substring_regex(self.distinct, "^[a-z]{2,}[^su]s$")
        is_plural = to_numpy_mask(looks_plural).take(self.index) & ~self.among(
            _NON_UNIT_WORDS
        )
        is_count_noun = is_plural & self.after(is_number)
        mentions = np.flatnonzero(np.isin(self.index, self.index[is_count_noun]))
        mentions = mentions[np.argsort(self.index[mentions], kind="stable")]
        antecedents = mentions[
            np.maximum.accumulate(np.arange(len(mentions)) * is_count_noun[mentions])
        ]
        text_start = self.tokens.first[
            np.searchsorted(self.tokens.first, mentions, "right") - 1
        ]
        is_recent = antecedents >= np.maximum(
            text_start, mentions - _MAX_MENTION_TOKENS
        )
        is_count_noun[mentions] = (
            is_count_noun[antecedents]
            & (self.index[antecedents] == self.index[mentions])
            & is_recent
        )
        return is_count_noun

    def types(self) -> np.ndarray:
        """Classify each token. Capitalised or one-letter units count only where a unit is expected."""
        first_chars = pc.utf8_slice_codeunits(self.distinct, 0, 1)
        masks = pc.utf8_is_upper(first_chars), pc.ascii_is_decimal(first_chars)
        is_capitalised, is_digits = (
            to_numpy_mask(mask).take(self.index) for mask in masks
        )
        is_number = is_digits | self.among(NUMBERS)
        is_unit = self.among(UNITS)
        is_number |= self.parted_by(
            "", self.after(is_digits) & self.among(("st", "nd", "rd", "th"))
        )
        is_long_or_cued = (self.tokens.ends - self.tokens.starts > 1) | self.after(
            self.among(_TARGET_UNIT_CUES)
        )
        is_unambiguous = is_unit & (
            self.after(is_number) | ~is_capitalised & is_long_or_cued
        )
        is_unit = (
            is_unambiguous
            | self.parted_by("[ /]", is_unit & self.after(is_unambiguous))
            | self.counted(is_number)
        )
        return np.select(
            [is_number, is_unit, is_capitalised & ~self.among(COMMON_WORDS)],
            [NUMBER, UNIT, NAME],
        )

    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's type, and whether it continues the previous token's slot."""
        types = self.types()
        connectors = {
            NUMBER: self.among(("and",)) & self.after(self.among(SCALES))
            | self.among(("point",)),
            UNIT: self.among(("per",)),
            NAME: self.among(NAME_PARTICLES),
        }
        for slot_type, is_connector in connectors.items():
            next_has_type = np.roll((types == slot_type) & self.continues, -1)
            types[is_connector & self.after(types == slot_type) & next_has_type] = (
                slot_type
            )
        is_same_type = (types != WORD) & (types == np.roll(types, 1)) & self.continues
        is_initial = (types == NAME) & (self.tokens.ends - self.tokens.starts == 1)
        follows_abbreviation = is_same_type & self.after(
            is_initial | self.among(TITLES)
        )
        return types, self.parted_by("[ \t]*|[-'/:]", is_same_type) | self.parted_by(
            r"\. ?", follows_abbreviation
        )

    def values(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each token's lower-cased literal form and of its canonical form."""
        literal_hashes = hash_strings(self.folded)
        canonical_forms = NUMBERS | UNITS | CANONICAL_FORMS
        lookup_idx = (
            pc.index_in(self.folded, pa.array(list(canonical_forms)))
            .fill_null(-1)
            .to_numpy()
        )
        canonical_hashes = hash_strings(pa.array(list(canonical_forms.values())))[
            lookup_idx
        ]
        return literal_hashes.take(self.index), np.where(
            lookup_idx < 0, literal_hashes, canonical_hashes
        ).take(self.index)


@dataclass(frozen=True)
class Template:
    """A batch of texts as tokens and as symbols, where a symbol is a plain word or a whole slot.

    Symbol `s` starts at token `cuts[s]`. `literal` has one hash per token and `values` one per
    symbol. For names, `heads` and `tails` hold the hashes of the first and last word; for other
    symbols they equal `values`.
    """

    tokens: Words
    symbols: Words
    cuts: np.ndarray
    literal: np.ndarray
    types: np.ndarray
    values: np.ndarray
    heads: np.ndarray
    tails: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Template":
        """Parse a batch of texts, which must not contain nulls."""
        tokens = _tokenize(texts)
        classifier = _TokenClassifier(tokens)
        (types, continues_slot), (literal_hashes, canonical_hashes) = (
            classifier.slots(),
            classifier.values(),
        )
        boundaries = np.append(np.flatnonzero(~continues_slot), len(tokens))
        first_idx = boundaries[:-1]
        last_idx = boundaries[1:] - 1
        continuation_idx = np.flatnonzero(continues_slot)
        values = canonical_hashes[first_idx]
        slot_idx = np.searchsorted(boundaries, continuation_idx) - 1
        np.add.at(
            values,
            slot_idx,
            combine_hashes(
                canonical_hashes[continuation_idx],
                (continuation_idx - boundaries[slot_idx]).view(np.uint64),
            ),
        )

        is_name = types[first_idx] == NAME
        text_offsets = np.searchsorted(boundaries, tokens.first)
        heads, tails = (
            np.where(is_name, canonical_hashes[token_idx], values)
            for token_idx in (first_idx, last_idx)
        )
        symbols = Words(
            tokens.data, tokens.starts[first_idx], tokens.ends[last_idx], text_offsets
        )
        return cls(
            tokens,
            symbols,
            boundaries,
            literal_hashes,
            types[first_idx],
            values,
            heads,
            tails,
        )
