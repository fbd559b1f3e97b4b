"""Tokenize text and build templates with typed placeholders for numbers, units and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# Spelled-out numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion
""".split()
# Units of length, mass, volume, time, speed, currency and percentage, and their symbols.
MEASUREMENT_UNITS = """
mm cm m km ft millimeter millimeters centimeter centimeters meter meters metre metres kilometer
kilometers kilometre kilometres inch inches foot feet yard yards mile miles
mg g kg oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons
ml l liter liters litre litres gallon gallons cup cups pint pints
second seconds minute minutes hour hours day days week weeks month months year years mph kph
cent cents dollar dollars euro euros yen percent degree degrees $ € £ ¥ % °
""".split()
# Words that are capitalised because they start a sentence, not because they are names.
SENTENCE_OPENERS = """
after all an and as at before but by calculate can do does each every find for from given he her his
how if in is it its let of on she since so suppose that the their then there these they this to we
what when where which while who why with you
""".split()

_WORD_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°]"
_CAPITALISED_PATTERN = r"^\p{Lu}\p{M}*+\p{Ll}"


def tokenize_words(text: Column) -> Column:
    """Split text into words, numbers and unit symbols, treating other characters as delimiters."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def to_template(words: Column) -> Column:
    """Replace numbers, units and names with placeholders, and lowercase all other words.

    A name is any capitalised word that is not a number, unit or sentence opener. All-caps words are
    not treated as names.
    """

    def normalize_word(word: Column, lowercased: Column) -> Column:
        is_name = (
            (word != lowercased)
            & ~lowercased.isin(SENTENCE_OPENERS)
            & word.rlike(_CAPITALISED_PATTERN)
        )
        return (
            F.when(lowercased.isin(MEASUREMENT_UNITS), UNIT)
            .when((word < ":") | lowercased.isin(NUMBER_WORDS), NUMBER)
            .when(is_name, NAME)
            .otherwise(lowercased)
        )

    return F.zip_with(words, F.transform(words, F.lower), normalize_word)


def is_slot(token: Column) -> Column:
    return token.startswith("<")
