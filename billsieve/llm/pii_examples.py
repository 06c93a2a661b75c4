"""Synthetic PII examples for training the entity tagger without an annotated corpus.

Most names are random syllables, so the tagger must rely on context, word shape and repetition. Names and non-names
share the same neutral templates, where only a common given name or a cue elsewhere in the text distinguishes them.
Non-names are also drawn from common words and corpus words, and cue words also appear without a name as hard negatives.
"""

import re
from random import Random

Span = tuple[int, int, str]
Example = tuple[str, list[Span]]

# Given names that are common in many countries and rarely have another meaning.
GIVEN_NAMES = """
    aaron adam ahmed aisha alan albert alex alexander ali alice amanda amy ana andrea andrew angela anna anne anthony
    antonio barbara benjamin betty brian carlos carmen catherine charles charlotte chris christopher claire daniel
    david deborah diego donald dorothy edward elena elizabeth emily emma eric fatima francisco gary george giovanni
    hannah hans helen henry hiroshi ibrahim isabel ivan jacob james jane jason jean jeffrey jennifer jessica john
    jonathan jorge josé joseph joshua juan julia karen katherine kenneth kevin laura linda lisa lucas luis manuel
    margaret maria marie martin mary matthew melissa michael michelle miguel mohammed nancy natalia nicholas nicole
    olga oliver olivia omar patricia patrick paul pedro peter pierre priya rachel rahul rebecca richard robert ronald
    ruth ryan samuel sandra sara sarah scott sharon sofia sophie stefan stephanie stephen steven susan thomas timothy
    victor wei william yuki
""".split()

# Non-name words that often start a sentence or appear in a heading.
COMMON_WORDS = """
    a about account after all also an and any are as at be because before but by called can center class click company
    could customer data default department do does during each error every example false file first for from general
    had has have he help her here his home how however i if in information is it its last let list madam manager many
    me more most my name new next no none not note now number of office on once one only or other our page please
    price privacy product report return returns sales section see service services set she should since sir so some
    such support system table team terms thank thanks that the their then there these they this those to today true
    type under unknown until us use used user using value was we were what when where which while who why will with
    without would yes you your
""".split()

# Cues after which even a lowercase word may be a name.
TITLES = (
    "dr",
    "frau",
    "herr",
    "madame",
    "monsieur",
    "mr",
    "mrs",
    "ms",
    "prof",
    "señor",
    "señora",
)
NAME_CUES = ("name is", "name ist", "appelle", "llamo")

# Templates that identify a word as a person's name, in English, German, French and Spanish.
INTRODUCTION_TEMPLATES = (
    "Mr. {last}",
    "Mr {full}",
    "Mrs. {last}",
    "Ms. {full}",
    "Dr. {last}",
    "Dr. {full}",
    "Prof. {last}",
    "my name is {full}",
    "my name is {first}",
    "Dear {first},",
    "Dear {full},",
    "Name: {full}",
    "Regards, {full}",
    "Sincerely, {full}",
    "signed by {full}",
    "contact {full}",
    "{full} <{email}>",
    "{email}",
    "write to {email}",
    "patient {full}",
    "Herr {last}",
    "Frau {full}",
    "mein Name ist {full}",
    "Monsieur {last}",
    "Madame {full}",
    "je m'appelle {full}",
    "señor {last}",
    "señora {full}",
    "me llamo {full}",
)

# Templates for other PII, followed by templates for non-PII numbers. Each # is replaced with a random digit.
DETAIL_TEMPLATES = (
    "call {phone}",
    "call me at {phone}",
    "Phone: {phone}",
    "Tel. {phone}",
    "mobile {phone}",
    "fax {phone}",
    "Telefon {phone}",
    "téléphone : {phone}",
    "teléfono: {phone}",
    "lives at {address}",
    "Address: {address}",
    "{address}",
    "SSN {id}",
    "SSN is {id}",
    "passport {id}",
    "social security number {id}",
    "Passport number: {id}",
)
NUMBER_TEMPLATES = (
    "costs ###.##",
    "in ####",
    "version #.#",
    "page ## of {thing}",
    "on ####-##-##",
    "at ##:##",
    "order ######",
    "the number is ###",
    "Top ## {other} {other} List",
    "{other} License, Version #.#",
    "from ####-####",
    "by ##%",
    "{code}",
    "key={code}",
    'id = "{code}"',
    "################",
    "#########",
    "#,###,###",
    "## ##",
    "# ## ### ##",
)

# Templates whose context does not reveal the entity type.
NEUTRAL_TEMPLATES = (
    "{}",
    "{}",
    "{},",
    "{}'s",
    "{} is",
    "is {}",
    "about {}",
    "from {}",
    "to {}",
    "by {}",
    "at {}",
    "the {}",
)
HEADING_TEMPLATES = (
    "{other} {other} {other}",
    "The {other} Of {thing}",
    "{other}, {other}, {thing}",
    "{other}. {thing}",
    "{other}: {thing}",
    "{other}. {other}. {other}",
)
FALSE_CUE_TEMPLATES = (
    "the name {other}",
    "a name. {other}",
    "(name)\n\n   {other}",
    'its name is "{other}"',
    "the name is {word} {word}",
    "name, {other}",
    "name: {everyday}",
    "contact {everyday} {everyday}",
    "contact {word}",
    "Dear {everyday},",
    "in contact. {other}",
    "call {other}",
    "its address. {other}",
    "regards {word}",
    "signed by {word} {other}",
)

# Formats of phone numbers, ID numbers and addresses.
VALUE_FORMATS = {
    "phone": (
        "###-###-####",
        "(###) ###-####",
        "###-####",
        "0### ######",
        "0# ## ## ## ##",
        "###.###.####",
    ),
    "id": ("###-##-####", "#########", "X########"),
    "address": (
        "### {other} Street",
        "## {other} Avenue",
        "#### {other} {other} Road",
        "# {other} Lane",
    ),
}

_CUED_INTRODUCTIONS = [
    template
    for template in INTRODUCTION_TEMPLATES
    if any(f"{cue} {{full}}" in template for cue in NAME_CUES)
]
_NAME_SLOTS = ("first", "last", "full")
_REPEAT_COUNTS = (0, 1, 1, 2, 3, 5, 12)
_SYLLABLE_COUNTS = (1, 2, 2, 2, 3, 3, 3, 4)
_NON_NAME_TEMPLATES = ("{thing}", "{thing}", "{thing}", "{thing}s")


def _generate_word(rng: Random) -> str:
    syllables = (
        rng.choice("bdfgjklmprstvw") + rng.choice("aeiou")
        for _ in range(rng.choice(_SYLLABLE_COUNTS))
    )
    return ("".join(syllables) + rng.choice(("", "n", "r", "k"))).capitalize()


def _sample_non_name(slot: str, words: list[str], rng: Random) -> str:
    """Sample a common word, a corpus word from `words` or a synthetic word, capitalised unless the slot is `word`."""
    choices = [rng.choice(COMMON_WORDS), rng.choice(words), _generate_word(rng)]
    chosen = choices[0] if slot == "everyday" else rng.choice(choices)
    return chosen.lower() if slot == "word" else chosen.capitalize()


def _fill_template(
    template: str, values: dict[str, str], words: list[str], rng: Random
) -> Example:
    text, spans = "", []
    for i, part in enumerate(re.split(r"\{(\w+)\}", template)):
        if i % 2 == 0:
            text += re.sub("#", lambda _: str(rng.randrange(10)), part)
            continue
        value = (
            _fill_template(rng.choice(VALUE_FORMATS[part]), values, words, rng)[0]
            if part in VALUE_FORMATS
            else values.get(part)
        )
        value = _sample_non_name(part, words, rng) if value is None else value
        if part in VALUE_FORMATS or part in _NAME_SLOTS:
            spans.append(
                (
                    len(text),
                    len(text) + len(value),
                    part if part in VALUE_FORMATS else "name",
                )
            )
        text += value
    return text, spans


def _generate_sentence(phrase: str, words: list[str], rng: Random) -> str:
    words = rng.choice([words, COMMON_WORDS])
    before, after = (rng.choices(words, k=rng.randrange(4)) for _ in range(2))
    sentence = " ".join([*before, phrase, *after])
    return sentence[0].upper() + sentence[1:] + rng.choice((". ", ". ", ".\n", "\n"))


def invent_example(background: str, rng: Random) -> Example:
    """Generate a text and its PII spans by mixing `background` with synthetic sentences padded with its words."""
    words = [
        word for word in background.split() if word.isalpha() and word.islower()
    ] + [_generate_word(rng).lower()]
    use_common_name = rng.random() < 0.35
    first_name = (
        rng.choice(GIVEN_NAMES).capitalize() if use_common_name else _generate_word(rng)
    )
    last_name = _generate_word(rng)
    values = {
        "first": first_name,
        "last": last_name,
        "full": f"{first_name} {last_name}",
    }
    introduction = rng.choice(INTRODUCTION_TEMPLATES)
    if use_common_name and rng.random() < 0.7:
        introduction = rng.choice(NEUTRAL_TEMPLATES).format(
            rng.choice(("{first}", "{full}"))
        )
    if rng.random() < 0.1:
        introduction = rng.choice(_CUED_INTRODUCTIONS)
        values = {slot: name.lower() for slot, name in values.items()}
    values |= {
        "background": background,
        "email": f"{first_name}{rng.choice('._')}{last_name}@example.org".lower(),
    }
    values["thing"] = " ".join(
        _sample_non_name("thing", words, rng) for _ in range(rng.choice((1, 1, 2)))
    )
    values["code"] = rng.choice((str.lower, str.upper))(
        rng.randbytes(rng.randint(2, 12)).hex()
    )

    phrases = [
        rng.choice(NUMBER_TEMPLATES),
        rng.choice(HEADING_TEMPLATES + DETAIL_TEMPLATES),
        rng.choice(FALSE_CUE_TEMPLATES),
    ]
    phrases += [
        rng.choice(NEUTRAL_TEMPLATES).format(non_name)
        for non_name in rng.choices(_NON_NAME_TEMPLATES, k=rng.choice(_REPEAT_COUNTS))
    ]
    if rng.random() < 0.8:
        name_slots = [
            slot for slot in ("{first}", "{last}") if slot in introduction
        ] or ["{first}", "{last}", "{full}"]
        mentions = rng.choices(name_slots, k=rng.choice(_REPEAT_COUNTS))
        phrases += [
            introduction,
            *(rng.choice(NEUTRAL_TEMPLATES).format(mention) for mention in mentions),
        ]
    sentences = [
        "{background}\n",
        *(_generate_sentence(phrase, words, rng) for phrase in phrases),
    ]
    rng.shuffle(sentences)
    return _fill_template("".join(sentences), values, words, rng)
