"""Training examples for a corpus in which nobody has marked personal data.

Invented values and harmless look-alikes are set between the corpus's own words. Where marked texts
exist, train on those instead or as well.
"""

import random
import re
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import reread
from tablelore.functions.text import or_empty
from tablelore.llm.personal_formats import CONTEXT_KEYWORDS, NON_PII_KEYWORDS
from tablelore.llm.rows import bounded_sample, deterministic_uniform

# Placeholders: # is a digit, ~ a hex digit, ^ an uppercase letter, * a name, ! a Luhn check digit.
# These are PII with or without a preceding context keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *("*[at]*[dot]com", "* (at) * (dot) org", "* at * dot com"),
        *("*.* @ *.net", "* [at] *.de"),
    ),
    "ip": (
        "2001:db8:~~~~:~~:~~~~:~~~:~~~~:~~~~",
        "fe80::~~~~:~~~:~~~~",
        "1##[.]##[.]#[.]1##",
    ),
    "card": (
        "4###.####.####.###!",
        "5### #### #### ###!",
        "4##############!",
        "37############!",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00^^^^##############",
        "ES00" + " ####" * 5,
    ),
}
# These are PII only after a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("################", "#### #### #### ####"),
    "phone": ("##########", "###-####", "###########"),
    "national_id": ("#########",),
}
_NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "0#/2#/19##",
        "19##-20##",
        "1#:3#:0#",
        "~~:~~:~~:~~:~~:~~",
    ),
    *("#.###.###", "## ### ### views", "$#########", "######### bytes", "#.########"),
    *("978-#-###-#####-#", "^^## #### ####", "^^##^^^^########", "#.##.###.####"),
    *(
        "16###########",
        "############",
        "########",
        "available at *.com",
        "look at *.py",
    ),
)
_CONTEXT_CHARACTERS = 60


def _with_check_digits(value: str) -> str:
    if value.endswith("!"):
        reversed_digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
        checksum = sum(
            sum(divmod(digit * (2 - i % 2), 10))
            for i, digit in enumerate(reversed_digits)
        )
        return value[:-1] + str(-checksum % 10)
    if re.match("(DE|GB|ES)00", value):
        numeric_iban = "".join(
            str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
        )
        return f"{value[:2]}{98 - int(numeric_iban) % 97:02}{value[4:]}"
    return value


def _generate_example(context: str, seed: int) -> dict:
    rng = random.Random(seed)
    alphabets = {"#": digits, "~": "0123456789abcdef", "^": ascii_uppercase}

    def fill_placeholder(char: str) -> str:
        if char == "*":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(alphabets.get(char, char))

    templates = rng.choice(
        [
            _UNAMBIGUOUS_TEMPLATES,
            _UNAMBIGUOUS_TEMPLATES,
            _AMBIGUOUS_TEMPLATES,
            _AMBIGUOUS_TEMPLATES,
            {None: _NON_PII_TEMPLATES},
        ]
    )
    kind = rng.choice(list(templates))
    value = _with_check_digits(
        "".join(map(fill_placeholder, rng.choice(templates[kind])))
    )
    has_pii_keyword = kind is not None and rng.random() < 0.4
    is_pii = has_pii_keyword or templates is _UNAMBIGUOUS_TEMPLATES
    keywords = (
        CONTEXT_KEYWORDS[kind]
        if has_pii_keyword
        else () if is_pii or rng.random() < 0.6 else NON_PII_KEYWORDS
    )
    keyword_phrase = (
        rng.choice(keywords) + rng.choice((" ", ": ", " no. ", " number is "))
        if keywords
        else ""
    )
    words = context.split()
    prefix = " ".join([*words[: len(words) // 2], keyword_phrase])
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    text = " ".join([prefix + value, *words[len(words) // 2 :]])
    return {"text": text, "spans": [span] if is_pii else []}


def generate_training_examples(
    docs: DataFrame, examples: int = 6000, max_documents: int = 1000
) -> DataFrame:
    """Generate about ``examples`` rows for ``train_span_model`` from up to ``max_documents`` texts."""

    @F.arrow_udf(
        "text string, spans array<struct<kind: string, start: long, end: long>>"
    )
    def generate_batch(contexts: pa.Array, seeds: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        records = list(map(_generate_example, contexts.to_pylist(), seeds.to_pylist()))
        return pa.array(
            records, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
        )

    sample = bounded_sample(
        docs.select("doc_id", "text"),
        deterministic_uniform("doc_id", "text"),
        max_documents,
    )
    # Strip digits and symbols so that a context cannot contain unlabelled PII.
    letters_only = F.regexp_replace(or_empty("text"), r"\P{L}+", " ")
    contexts = F.regexp_extract_all(
        letters_only, F.lit(f".{{1,{_CONTEXT_CHARACTERS}}}|^$"), 0
    )
    sample = reread(
        sample.select(contexts.alias("contexts"), F.xxhash64("text").alias("seed"))
    )

    def sample_context(example_index: Column) -> Column:
        seed = F.xxhash64("seed", example_index)
        context = F.col("contexts")[F.pmod(seed, F.size("contexts")).cast("int")]
        return F.struct(context.alias("context"), seed.alias("seed"))

    example_indices = F.sequence(F.lit(0), F.lit(examples // max(sample.count(), 1)))
    sampled_contexts = sample.select(
        F.inline(F.transform(example_indices, sample_context))
    )
    return sampled_contexts.select(
        generate_batch("context", "seed").alias("made")
    ).select("made.*")
