"""A small synthetic training set for the PII tagger, for teams that have no labelled data yet.

All values are randomly generated from templates. None is taken from a real person.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.llm.word_shapes import CUES
from panelcast.runtime import create_local_dataframe

EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Template syntax: <kind:...> marks a labelled span. {d4} expands to four digits, and likewise for the other
# alphabets below. {word} and {Word} expand to random words, {any} to a random word with random casing, and a key
# of CUES to a cue word from that category.
PII_FORMATS = [
    "<phone:({d3}) {d3}-{d4}>",
    "<phone:{d3}-{d3}-{d4}>",
    "<phone:{d3}.{d3}.{d4}>",
    "<phone:+{d1} ({d3}) {d3}-{d4}>",
    "{phone}: <phone:0{d3} {d7}>",
    "<email:{word} {at} {word} {dot} com>",
    "<email:{word}.{word} {at} {word}.org>",
    "<card:{d16}>",
    "<card:{d4} {d4} {d4} {d4}>",
    "<card:{d4}-{d4}-{d4}-{d4}>",
    "<card:{d4} {d6} {d5}>",
    "<account:{d3}-{d2}-{d4}>",
    "<account:DE{d20}>",
    "<account:DE{d2} {d4} {d4} {d4} {d4} {d2}>",
    "<secret:{credential}={h18}>",
    "<secret:{credential}={B10}>",
    "<secret:{credential}={d8}>",
    "<secret:{credential}={word}{d2}>",
    '{credential} = "<secret:{h40}>"',
    '{credential} = "<secret:{B24}>"',
    "{credential}: <secret:{B12}>",
    "<secret:AKIA{U16}>",
    "<secret:AKIA{L16}>",
    "<secret:ghp_{B36}>",
    "<secret:{word}_{B36}>",
    "{title} <name:{Word} {Word}> {word}",
    "{title}. <name:{Word} {Word}>,",
    "{title}. <name:{Word}> {word}",
    "<address:{d2} {Word} {street}>",
    "<address:{d3} {Word} {Word} {street}>",
]
NON_PII_FORMATS = [
    "{d1}",
    "{d2}",
    "{d3}",
    "{d4}",
    "{d6}",
    "{d8}",
    "({d4})",
    "{d2}%",
    "${d3}.{d2}",
    "{d1},{d3},{d3}",
    "{d2}:{d2}",
    "{d4}-{d2}-{d2}",
    "{d2}/{d2}/{d4}",
    "{d2}.{d2}.{d4}",
    "{d2} {Word} {d4}",
    "{d4}-{d4}",
    "{d2} {d3} {d2}",
    "{d4} {d4}",
    "Version {d1}.{d1}.",
    "version {d1}.",
    "v{d1}.{d2}.{d1}",
    "{d3}.{d3}.{d2}.{d3}",
    "CC BY-SA {d1}.{d1}",
    "{word}{d1}",
    "{word} = {d2}",
    '{word} = "{word}"',
    "{word}={d2}&{word}={word}",
    "https://{word}.org/{word}/{d4}",
    "{word}_{word}",
    "{word} {h40}",
    "{word} {h7}",
    "{L20}",
    "{Word} {Word} {Word}",
    "{d2} {Word} {Word}",
    "{word} {street} {word}",
    "@{word}",
    "{word} {credential} {word}",
    "{credential}: {word} {word}",
    "{phone} {word}",
    "{account} {word}",
    "{title} {word}",
    "{Word}{Word}",
    "{word}{Word} {Word}{Word}",
    "{Word} {Word} {Word} {Word} {Word} {Word}",
    "{Word}. {Word}. {Word}",
    "{word}.{word}",
    "{word}.org {word}.com {word}.{word}",
    "{word}.{word} {word} {word}.org",
    "{word} [{word}] {word}",
    "{any} {Word} {Word} {word}",
    "{any}. {Word} {Word},",
    "{any}. {Word} {word}",
    "{any} {any}. {Word} {word}",
]

_ALPHABETS = {
    "d": string.digits,
    "h": string.hexdigits[:16],
    "L": string.ascii_uppercase,
    "U": string.ascii_uppercase + "234567",
    "B": string.ascii_letters + string.digits,
}


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=1 + int(rng.expovariate(1 / 6)))
    )


def _fill_placeholder(rng: random.Random, field: str) -> str:
    if field in (*CUES, "any"):
        word = rng.choice(CUES[field].split()) if field in CUES else _random_word(rng)
        return rng.choice([str.lower, str.capitalize, str.upper])(word)
    if field in ("word", "Word"):
        return (
            _random_word(rng)
            if field == "word"
            else f"{_random_word(rng)}{rng.choice('aeinr')}".capitalize()
        )
    return "".join(rng.choices(_ALPHABETS[field[0]], k=int(field[1:])))


def _random_filler_words(rng: random.Random) -> list[str]:
    """Generate up to five filler words, occasionally in all caps or with trailing symbols."""
    template = rng.choices(["{}", "{}!!", "{}***", "{} |"], [17, 1, 1, 1])[0]
    case_funcs = (
        [str.upper]
        if rng.random() < 0.15
        else [*[str.lower] * 5, *[str.capitalize] * 3, str.upper]
    )
    words = (
        rng.choice(case_funcs)(_random_word(rng)) + rng.choice(["", "", "", ",", "."])
        for _ in range(rng.randrange(6))
    )
    return [template.format(word) for word in words]


def _parse_annotations(annotated_text: str) -> dict:
    text, spans = "", []
    for kind, value, plain_text in re.findall(
        r"<(\w+):([^>]*)>|([^<]+)", annotated_text
    ):
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + plain_text
    return {"text": text, "spans": spans}


def generate_synthetic_rows(n_rows: int = 4000, seed: int = 42) -> list[dict]:
    """Generate labelled sentences, each a templated value surrounded by random filler words.

    Half of the rows contain PII. In some of those, a second PII value of a different kind follows immediately.
    """
    rng, rows = random.Random(seed), []
    for row_idx in range(n_rows):
        template = rng.choice(NON_PII_FORMATS if row_idx % 2 else PII_FORMATS)
        if row_idx % 8 == 0:
            kind_tag = re.search(r"<\w+:", template)[0]
            template += " " + rng.choice(
                [candidate for candidate in PII_FORMATS if kind_tag not in candidate]
            )
        value = re.sub(
            r"\{(\w+)\}", lambda match: _fill_placeholder(rng, match[1]), template
        )
        suffix = rng.choice(["", "", "", ",", ".", "!!"])
        rows.append(
            _parse_annotations(
                " ".join(
                    [
                        *_random_filler_words(rng),
                        value + suffix,
                        *_random_filler_words(rng),
                    ]
                )
            )
        )
    return rows


def create_synthetic_examples(spark: SparkSession) -> DataFrame:
    """Return ``generate_synthetic_rows`` as a DataFrame of ``text`` and ``spans``, extendable with custom examples."""
    return create_local_dataframe(
        spark, generate_synthetic_rows(), StructType.fromDDL(EXAMPLES_SCHEMA)
    )
