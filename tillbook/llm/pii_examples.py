"""Training examples for an unlabelled corpus: synthetic entities and hard negatives embedded in corpus text.

Every name, number and secret here is randomly generated, not real personal data.
"""

from __future__ import annotations

import calendar
import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from tillbook.llm.pii_patterns import Span, passes_luhn


class TrainingExample(NamedTuple):
    """A short text with all of its entity spans."""

    text: str
    spans: Sequence[Span]


# Placeholders for :func:`_fill_template`: # is a digit, ^ an uppercase letter, ~ a hex digit, <name> a generated value.
_DATE_TEMPLATES = (
    "<year>-0#-1#",
    "1#/0#/<year>",
    "2#.0#.<year>",
    "1# <month> <year>",
    "# <month> <year>",
    "<month> 2#, <year>",
)
_RANDOM_STRING_TEMPLATES = ("<hex>", "<HEX>", "<random>")
_SECRET_CUES = tuple(
    f"{name}{assignment}"
    for name in (
        "token",
        "api_key",
        "apikey",
        "secret",
        "password",
        "access_key",
        "client_secret",
    )
    for assignment in (' = "{}"', "={}", ": {}", " = '{}'")
)

# Maps each entity kind to (context templates, value templates) pairs.
_ENTITY_TEMPLATES = {
    "person": [
        (
            (
                "Mr. {}",
                "Mrs. {}",
                "Ms. {}",
                "Dr. {}",
                "Herr {}",
                "Frau {}",
                "Madame {}",
                "Señora {}",
            ),
            ("<Word>",),
        ),
        (
            ("my name is {}", "Name: {}", "signed {}", "Dear {},", "Dr. {}", "Mr. {}"),
            ("<Word> <Word>",),
        ),
        (
            ("{}", "contact {}", "my name is {}"),
            ("<given> <Word>", "<given> ^. <Word>"),
        ),
        (("my name is {}", "Name: {}"), ("<word> <word>", "<letters> <letters>")),
    ],
    "address": [
        (
            ("{}", "lives at {}", "Address: {}"),
            ("<number> <Word> <street>", "<number> <Word> <Word> <street>"),
        ),
        (
            ("{}", "Adresse: {}"),
            ("<number> rue <Word>", "<number> avenue <Word>", "Calle <Word> <number>"),
        ),
    ],
    "birth_date": [
        (
            (
                "born on {}",
                "born {}",
                "DOB: {}",
                "date of birth: {}",
                "geboren am {}",
                "nacido el {}",
            ),
            _DATE_TEMPLATES,
        ),
    ],
    "local_phone": [
        (
            ("{}", "call {}", "phone: {}"),
            ("(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"),
        ),
        (
            ("phone: {}", "Tel. {}", "mobile {}", "fax: {}"),
            ("0### ### ####", "0##########", "0### #######"),
        ),
    ],
    "national_id": [
        (("{}", "SSN {}", "social security number: {}"), ("###-##-####",)),
        (
            ("passport {}", "passport no. {}", "DNI {}", "SSN: {}"),
            ("^########", "########^", "#########"),
        ),
    ],
    "iban": [
        (
            ("{}", "IBAN {}"),
            (
                "^^## #### #### #### #### ##",
                "^^####################",
                "^^## ^^^^ #### #### #### ##",
            ),
        ),
    ],
    "card_number": [(("{}", "card {}"), ("<card>",))],
    "ipv6": [
        (
            ("{}", "host {}"),
            (
                "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
                "2001:db8::~~~~:~~~",
                "fe80::~~~~:~~~~",
            ),
        )
    ],
    "secret": [
        ((*_SECRET_CUES, "Bearer {}"), _RANDOM_STRING_TEMPLATES),
        (
            (*_SECRET_CUES, "Bearer {}"),
            ("<hex>", "<HEX>", "<Word>##<word>#", "<word>####"),
        ),
        (_SECRET_CUES, ("<word><word>", "<letters>")),
    ],
}
KINDS = tuple(_ENTITY_TEMPLATES)

# Text that resembles an entity but is not PII.
_HARD_NEGATIVE_TEMPLATES = (
    *_DATE_TEMPLATES,
    *(f"published on {template}" for template in _DATE_TEMPLATES),
    *(
        f"{cue}{template}"
        for cue in ("", "commit ", "checksum: ", "id = ")
        for template in _RANDOM_STRING_TEMPLATES
    ),
    *(f"{cue}<not_card>" for cue in ("", "", "", "", "card ", "order ", "<number> ")),
    *(
        "<Word> <Word>",
        "<Word> <Word> <Word>",
        "<Word>, <Word>",
        "<Word>. <Word>",
        "^^^ <Word> <Word>, <word> #",
    ),
    *(
        "<number>",
        "<number> <Word>",
        "<Word> <number>",
        "<number> <number> <number>",
        "<year>-<year>",
        "#,###.##",
    ),
    *(
        "version #.#",
        "<Word> #.#",
        "#.##.#",
        "^^ ^^-^^ #.#",
        "1#:2#:3#",
        "ISBN 978-#-###-#####-X",
        "#########",
    ),
    *(
        '<word> = "<Word>"',
        'name = "<word>#"',
        '<word> = "<hex>"',
        "the token <Word>",
        "password. <Word>",
        "(<year>)",
    ),
    *(
        "3##.###.#.##",
        "<street> <word>",
        "born in <Word>",
        "<word>/<year>/0#/<Word>",
        "call <Word>",
        "####-####",
    ),
    *(
        '<word> = "<letters>"',
        "the token <letters>",
        "it is <letters> <letters>",
        "<word>: <letters> <letters>",
    ),
)

# Common given names in English, French, German and Spanish, and English street suffixes.
_GIVEN_NAMES = """
    Alice Ana Anna Carlos Carmen Claire Daniel David Elizabeth Emma Hans James Jane Jean Jennifer John José
    Juan Julia Klaus Laura Linda Lucía Maria Marie Mary Michael Paul Peter Pierre Robert Sarah Sophie Thomas
""".split()
_STREET_SUFFIXES = (
    "Street",
    "Road",
    "Avenue",
    "Lane",
    "Drive",
    "Boulevard",
    "St",
    "Rd",
    "Ave",
)
_FILLER_WORDS = "The report was sent to us in the morning, and it is now with the others. We have read it.".split()


def generate_synthetic_examples(
    snippets: Sequence[str], n_examples: int, seed: int = 0
) -> list[TrainingExample]:
    """Generate ``n_examples`` examples, each with up to two entities or hard negatives between a few snippet words.

    Snippet words containing a digit or an at sign are excluded, since they could be unlabelled entities.
    """
    rng = random.Random(seed)
    words = [word for snippet in snippets for word in re.findall(r"\S+\n?", snippet)]
    words = [
        word for word in words if len(word) <= 24 and not re.search("[0-9@]", word)
    ] + _FILLER_WORDS
    vocabulary = [
        word for word in words if word.isalpha() and word.islower() and len(word) > 2
    ]

    def sample_filler(max_words: int) -> str:
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.randint(0, max_words)])

    examples = []
    for _ in range(n_examples):
        text, spans = sample_filler(4), []
        for _ in range(rng.choice((0, 1, 1, 1, 1, 1, 2))):
            if rng.random() < 0.45:
                text += " " + _fill_template(
                    rng.choice(_HARD_NEGATIVE_TEMPLATES), rng, vocabulary
                )
                continue
            kind = rng.choice(KINDS)
            context_templates, value_templates = rng.choice(_ENTITY_TEMPLATES[kind])
            prefix, suffix = rng.choice(context_templates).split("{}")
            text = f"{text} {prefix}"
            value = _fill_template(rng.choice(value_templates), rng, vocabulary)
            spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + suffix + rng.choice(("", "", "", ".", ",", "!"))
        examples.append(
            TrainingExample(f"{text} {sample_filler(4 if spans else 8)}", spans)
        )
    return examples


def _fill_template(template: str, rng: random.Random, vocabulary: Sequence[str]) -> str:
    def random_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    def random_card_number(valid: bool) -> str:
        payload = rng.choice("3456") + random_string(string.digits, 15)[:-1]
        digits = payload + rng.choice(
            [digit for digit in string.digits if passes_luhn(payload + digit) == valid]
        )
        return rng.choice(("", "", " ", "-")).join(re.findall("....", digits))

    generators = {
        "#": lambda: random_string(string.digits, 1),
        "^": lambda: random_string(string.ascii_uppercase, 1),
        "~": lambda: random_string("0123456789abcdef", 1),
        "<word>": lambda: rng.choice(vocabulary),
        "<Word>": lambda: rng.choice(vocabulary).capitalize(),
        "<letters>": lambda: random_string(string.ascii_lowercase, *range(2, 11)),
        "<given>": lambda: rng.choice(_GIVEN_NAMES),
        "<street>": lambda: rng.choice(_STREET_SUFFIXES),
        "<month>": lambda: calendar.month_name[rng.randint(1, 12)],
        "<year>": lambda: str(rng.randint(1930, 2030)),
        "<number>": lambda: str(rng.randint(1, 10 ** rng.randint(1, 4))),
        "<hex>": lambda: random_string("0123456789abcdef", 24, 32, 40, 64),
        "<HEX>": lambda: random_string("0123456789ABCDEF", 24, 32, 40, 64),
        "<random>": lambda: random_string(
            string.ascii_letters + string.digits, 16, 20, 32, 44
        ),
        "<card>": lambda: random_card_number(True),
        "<not_card>": lambda: random_card_number(False),
    }
    return re.sub(r"[#^~]|<\w+>", lambda match: generators[match[0]](), template)
