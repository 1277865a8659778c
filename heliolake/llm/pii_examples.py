"""Synthetic training data for an unannotated corpus, built by inserting fake PII into its text.

All names, numbers and keys are randomly generated. The inserted mentions have known labels, and
the surrounding corpus text provides in-domain negative examples.
"""

import re
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from heliolake.llm.pii_patterns import Span
from heliolake.llm.pii_tagger import TITLES

# Format symbols: # digit, ^ uppercase letter, ~ hex digit, ? letter or digit, * word, & name.
_VALUE_FORMATS = {
    "email": ("*@*.com", "*.*@*.org", "*.##@*#.*.net", "*_*#@*.co.uk", "*@localhost"),
    "phone": ("+# (###) ###-####", "+## ## #### ####", "###-###-####", "###.###.####"),
    "dialled": ("### ### ####", "0#### ######", "###-####", "##########"),
    "ip": ("1##.##.#.1##", "##.1##.1##.##", "1#.#.##.#"),
    "card": ("#" * 16, "#" * 16, "####-####-####-####", "###-##-####", "^^" + "#" * 20),
    "number": ("#" * 8, "#" * 9, "#### #### #### ####", "^" + "#" * 8, "#" * 15),
    "key": ("~" * 40, "~" * 32, "?" * 32, "sk-" + "?" * 24, "^^^^#^^#^^^^##^^^#^^"),
    "password": ("*##", "&####", "?" * 12),
    "street": (
        "## & Street",
        "### & Road",
        "# & Avenue",
        "#### & & Lane",
        "## & Drive",
    ),
    "figure": (
        *("#", "##", "###", "#.#", "##.##", "#.#.##", "#,###", "##%", "######"),
        *(
            "20##-0#-1#",
            "1#/0#/20##",
            "1#:##",
            "v#.#",
            "^^-###",
            "#th",
            "*#",
            "3##.4##.#.##",
        ),
        *("https://*.com/*/##", "*.txt", "## ## ###", "20## 20##", "#" * 8),
    ),
    "thing": ("&", "&", "& &", "& & &", "^^^", "^" * 9, "^^ ^^-^^"),
    "year": ("19##", "20##"),
    "place": ("&",),
    "word": ("*",),
}
_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "~": hexdigits[:16],
    "?": ascii_letters + digits,
}
# Entity label for each template slot that holds PII.
_SLOT_KINDS = {
    **dict.fromkeys(["given", "family", "full"], "person"),
    **dict.fromkeys(
        ["email", "own_email", "word_email", "phone", "dialled", "ip"], "contact"
    ),
    **dict.fromkeys(["card", "number"], "account"),
    **dict.fromkeys(["key", "password"], "secret"),
    "street": "address",
}
_TITLES = [title + suffix for title in TITLES for suffix in ("", ".")]
_NAME_CUES = (
    "my name is|Name:|Dear|signed|written by|Regards,|patient|contact|Author:".split(
        "|"
    )
)
# Each entry pairs templates that identify a value with templates that repeat it without a cue.
_PII_TEMPLATES = (
    (
        [f"{title} {{{name}}}" for title in _TITLES for name in ("family", "full")],
        ["{family}"],
    ),
    ([f"{cue} {{full}}" for cue in _NAME_CUES], ["{given}", "{family}", "{full}"]),
    (["{full} <{own_email}>", "Dear {given},", "my name is {given}"], ["{given}"]),
    (
        ["{email}", "mail {email}", "{word_email}", "{word_email}", "{phone}", "{ip}"],
        [],
    ),
    (
        ["call {dialled}", "phone: {dialled}", "Tel. {dialled}", "mobile {dialled}"],
        ["{dialled}"],
    ),
    (["{card}", "card {card}"], ["{card}"]),
    (
        ["account {number}", "card {number}", "passport {number}", "SSN: {number}"],
        ["{number}"],
    ),
    (
        ['token = "{key}"', "api_key={key}", "secret: {key}", "Bearer {key}", "{key}"],
        ["{key}"],
    ),
    (
        ["password: {password}", "password={password}", "password is {password}"],
        ["{password}"],
    ),
    (["{street}", "lives at {street}", "address: {street}"], []),
    # Repeat places and products too, so that repetition alone does not signal PII.
    (
        ["in {place}", *[" ".join(["{place}"] * repeats) for repeats in (1, 2, 12)]],
        ["{place}"],
    ),
    (["the {place}", "{thing} {place}"], ["{place}", "{place}, {word} {place}"]),
    (["{thing}", "from {thing}"], ["{thing}"]),
    (["{figure} {thing} {year}", "in {year}", "{year}"], ["{year}", "{figure}"]),
)
# Hard negatives: templates that resemble those above but contain no PII.
_NON_PII_TEMPLATES = (
    *(
        "{thing}",
        "the {thing}",
        "in {thing}",
        "by {thing}",
        "is {thing}",
        "{thing}. {word}",
    ),
    *("{figure}", "{figure}", "version {figure}", "order {figure}", "{thing} {figure}"),
    *(
        "dear {word}",
        "name {word}",
        "contact {word}",
        "call {word}",
        "card {word}",
        "miss {word}",
    ),
    *(
        "token {word}",
        "account {word}",
        "patient {word}",
        "password {word}",
        "signed {word}",
    ),
    *("{word} street", "{word} road", "{word} = {figure}", "{word}: {thing}"),
)
_SLOT = re.compile(r"\{(\w+)\}")
# Lines with these characters may contain real PII and must not be used as negative examples.
_POSSIBLE_PII = re.compile(r"[0-9@]")
_WORDS_PER_EXAMPLE = 50
_REPEATS = (0, 0, 1, 1, 2, 3, 5, 12)


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` annotated examples from ``texts``, padded with random words if needed."""
    rng = Random(seed)
    lines = (
        line
        for text in texts
        for line in text.splitlines()
        if not _POSSIBLE_PII.search(line)
    )
    corpus_words = re.findall(r"(?<!\S)\S{1,100}\s", "\n".join(lines) + "\n")
    corpus_words += [_random_word(rng) + " " for _ in range(1000 - len(corpus_words))]
    return [_generate_example(corpus_words, rng) for _ in range(count)]


def _generate_example(
    corpus_words: Sequence[str], rng: Random
) -> tuple[str, list[Span]]:
    start = rng.randrange(len(corpus_words) - _WORDS_PER_EXAMPLE)
    passage = corpus_words[start : start + _WORDS_PER_EXAMPLE]
    segments = [[(word, None)] for word in passage]
    given = _random_word(rng).capitalize()
    family = _random_word(rng).capitalize()
    values = {"given": given, "family": family, "full": f"{given} {family}"}
    values["own_email"] = f"{given}.{family}@{_random_word(rng)}.com".lower()
    passage_word = rng.choice(
        re.findall("[A-Z][a-z]+", "".join(passage)) or [_random_word(rng)]
    )
    values["word_email"] = (
        f"{passage_word}.{rng.randrange(100)}@{_random_word(rng)}.com".lower()
    )
    templates = rng.choices(_NON_PII_TEMPLATES, k=rng.randrange(5))
    for cue_templates, repeat_templates in rng.sample(_PII_TEMPLATES, rng.randrange(7)):
        templates.append(rng.choice(cue_templates))
        templates += (
            rng.choices(repeat_templates, k=rng.choice(_REPEATS))
            if repeat_templates
            else []
        )
    for template in templates:
        suffix = rng.choice([" ", " ", " ", ", ", ". ", "\n"])
        segments.insert(
            rng.randint(0, len(segments)),
            [*_fill_template(template + suffix, values, rng)],
        )

    text, spans = "", []
    for part, kind in (part for segment in segments for part in segment):
        if kind:
            spans.append((kind, len(text), len(text) + len(part)))
        text += part
    return text, spans


def _fill_template(
    template: str, values: dict[str, str], rng: Random
) -> Iterator[tuple[str, str | None]]:
    """Yield a template's ``(text, kind)`` parts, caching slot values for reuse in the example."""
    for i, part in enumerate(_SLOT.split(template)):
        if i % 2 and part not in values:
            values[part] = "".join(
                _random_char(symbol, rng) for symbol in rng.choice(_VALUE_FORMATS[part])
            )
        yield (values[part], _SLOT_KINDS.get(part)) if i % 2 else (part, None)


def _random_char(symbol: str, rng: Random) -> str:
    if symbol in "*&":
        return _random_word(rng) if symbol == "*" else _random_word(rng).capitalize()
    return rng.choice(_ALPHABETS.get(symbol, symbol))


def _random_word(rng: Random) -> str:
    alphabets = ["bcdfghjklmnprstvwz", "aeiou"] * 5
    return "".join(map(rng.choice, alphabets[: rng.randint(3, 10)]))
