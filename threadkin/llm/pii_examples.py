"""Generate a small synthetic training set for the PII model, for teams without labelled data of their own.

All names, numbers and credentials are randomly generated from templates; no real personal data is used.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from threadkin.llm.word_shapes import CUE_WORDS

# Template syntax: # is a digit, % a hex digit, ^ an uppercase letter, * any letter or digit, ~ a random word
# and & a capitalized one. {role} is one of that role's cue words, and «...» delimits the PII span.
PII_TEMPLATES = {
    "name": (
        "{Honorific}. «& &»",
        "{Honorific}. «&»",
        "{Honorific} «& &»",
        "{Person}: «& &»",
        "my name is «& &»",
    ),
    "address": (
        "«## & {Street}»",
        "«### & {Street}»",
        "«#### & & {Street}»",
        "at «# & {Street}»",
    ),
    "phone": (
        "«(###) ###-####»",
        "«###-###-####»",
        "«+# (###) ###-####»",
        "{Phone}: «0### ### ####»",
        "{Phone}. «0# ## ## ## ##»",
        "{phone} «###-####»",
        "{phone}: «###.###.####»",
        "{Phone}: «0#########»",
    ),
    "email": (
        "«~ at ~ dot {domain}»",
        "«~.~ [at] ~ [dot] {domain}»",
        "«~(at)~.{domain}»",
        "«~[at]~.{domain}»",
    ),
    "ip": (
        "«2001:db8:%%%%:%%%%:%%%:%%%%:%%%%:%%%%»",
        "«2001:db8::%%%%:%%%:%%%%»",
        "«fe80::%%%%:%%%%:%%%%:%%%%»",
    ),
    "secret": (
        '{secret} = "«' + "%" * 40 + '»"',
        "{secret} = '«" + "*" * 24 + "»'",
        "{secret}: «" + "%" * 32 + "»",
        "{Secret} «" + "*" * 36 + "»",
        "{Secret}: «**#***#***»",
        "{secret} is «&##*#*»",
    ),
    "account": (
        "«###-##-####»",
        "{ACCOUNT}: «###-##-####»",
        "{ACCOUNT} «^^## #### #### #### #### ##»",
        "{account} «^########»",
    ),
}

# Hard negatives. Standard emails, IPv4 addresses and card numbers are here because regexes and checksums handle them.
NON_PII_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#.#",
        "#.#.#",
        "#.##.#.###",
        "##,###",
        "$##.##",
        "(####)",
        "####-####",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "###-###",
        "###-#-##-######-#",
        "## ### ###",
    ),
    *(
        "#" * 8,
        "#" * 10,
        "#" * 13,
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "###.##.###.##",
        "+##",
    ),
    *(
        "%" * 40,
        "%" * 32,
        "%" * 7,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "^^ ^^-^^ #.#",
        "Version #.#",
        "^^^####",
    ),
    *(
        "&",
        "& &",
        "& & &",
        "&. & &",
        "&: & &",
        "&, &",
        "is & &",
        "^^^ & & &",
        "## & &",
        "#### & ~",
        "^^^ ^^^^^ ^^",
    ),
    *(
        '~ = "~"',
        "~ = ##",
        "~ | ~ | ~",
        "~$$$ ~!!!",
        "~.##@~.~.{domain}",
        "~@~.{domain}",
        "https://~.{domain}/~/##",
    ),
    *(
        "at",
        "~ at ~",
        "At ~",
        "at ~ at",
        "dot",
        "~ dot ~",
        "is",
        "{domain}",
        "{street}",
        "the {street}",
        "{Street} ~",
    ),
    *(
        "{secret}",
        "{secret} is ~",
        "{Secret}. &",
        "{phone}",
        "{phone} ##",
        "{person}",
        "{person} is ~",
        "{account}",
    ),
    *("{honorific}", "{Person} ~", "{person}. &"),
    *(
        " ".join([word] * 8)
        for word in ("at", "At", "is", "Is", "dot", "&", "^^^", "##")
    ),
)

_ALPHABETS = {"#": string.digits, "%": "0123456789abcdef", "^": string.ascii_uppercase}
_ALPHABETS["*"] = string.ascii_letters + string.digits


def generate_labelled_examples(
    spark: SparkSession, count: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` in the schema expected by ``pii.train_model``."""
    rng = random.Random(seed)
    rows = [_generate_example(rng) for _ in range(count)]
    return spark.createDataFrame(
        rows, "text string, spans array<struct<kind string, start long, end long>>"
    )


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    """Generate one labelled line of random words, hard negatives and, usually, PII."""
    parts = [(None, "~")] * rng.randint(0, 12) + [
        (None, rng.choice(NON_PII_TEMPLATES)) for _ in range(rng.randint(0, 4))
    ]
    parts += [
        (kind, rng.choice(PII_TEMPLATES[kind]))
        for kind in rng.choices(list(PII_TEMPLATES), k=rng.choice((0, 1, 1, 2)))
    ]
    rng.shuffle(parts)
    text, spans = "", []
    for kind, template in parts:
        starts_sentence = not text or text.endswith(". ")
        prefix, *rest = re.split(
            "[«»]",
            _fill_template(
                "&" if template == "~" and starts_sentence else template, rng
            ),
        )
        if rest:
            spans.append((kind, len(text + prefix), len(text + prefix + rest[0])))
        text += "".join([prefix, *rest]) + rng.choice([" "] * 6 + [", ", ". "])
    return text.rstrip(), spans


def _fill_template(template: str, rng: random.Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        placeholder, role = match[0], match[1]
        if role:
            cue = rng.choice(CUE_WORDS[role.lower()])
            return (
                cue.upper()
                if role.isupper()
                else cue.capitalize() if role.istitle() else cue
            )
        if placeholder in _ALPHABETS:
            return rng.choice(_ALPHABETS[placeholder])
        word_length = rng.choice((1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, 7, 8, 9, 11, 14, 18))
        word = "".join(rng.choices(string.ascii_lowercase + "äéñ", k=word_length))
        return word.capitalize() if placeholder == "&" else word

    return re.sub(r"\{(\w+)\}|[#%^*~&]", replace_placeholder, template)
