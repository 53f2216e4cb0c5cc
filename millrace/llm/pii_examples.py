"""Synthetic labelled sentences for training the PII model, for users without labelled data of their own.

No value is real: Spark fills the masks below with characters selected by hash, and the fixed card numbers are the
well-known test numbers reserved by payment providers.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import array_literal

# The characters that can replace each mask placeholder.
ALPHABETS = {
    "#": "0123456789",
    "!": "123456789",
    "%": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "&": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "*": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
}

_NEUTRAL_CONTEXTS = ("{}", "and then {} was", "see {}, or", "Note:\n{}\nNext")
_NON_PII_CONTEXTS = (
    "order {} shipped",
    "invoice no. {}",
    "serial: {}",
    "ticket {} is open",
    "ref={}",
)
_SECRET_CONTEXTS = ("password={}", 'token = "{}"', "api_key: {}", "secret='{}' in")
_HEX_MASKS = tuple("%" * length + "#" for length in (17, 23, 31, 39, 63))

# Each entry is (PII kind, context sentences, value masks). A kind of None marks hard negatives that must not be redacted.
TEMPLATES = (
    (
        "email",
        (*_NEUTRAL_CONTEXTS, "write to {} today"),
        (
            "~~~~ [at] ~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~~.org",
            "~~~~## at ~~~~ dot net",
            "~~~~~ @ ~~~~~~.de",
        ),
    ),
    (
        "ip",
        (*_NEUTRAL_CONTEXTS, "client {} left"),
        ("2%%%:%%%:%%%%::%%", ":".join(["%%%%"] * 8), "fe80::%%%%:%%%:%%%%:%%%%"),
    ),
    (
        "card",
        (*_NEUTRAL_CONTEXTS, "{} 12/27"),
        ("4111.1111.1111.1111", "5555 5555 5555 4444", "4012888888881881"),
    ),
    (
        "card",
        ("card number {}", "Visa: {} expires"),
        ("4### #### #### ####", "5###-####-####-####"),
    ),
    (
        "phone",
        (*_NEUTRAL_CONTEXTS, "call {} now"),
        ("(!##) ###-####", "!##-###-####", "!##.###.####", "+!# ### ####"),
    ),
    (
        "phone",
        (*_NEUTRAL_CONTEXTS, "Tel. {}"),
        ("0! ## ## ## ##", "0!# #### ####", "+!# (#) ### ### ###"),
    ),
    (
        "phone",
        ("phone: {}", "call me on {} now"),
        ("!##-####", "!#########", "!## ### ###", "0!## #######"),
    ),
    ("national_id", (*_NEUTRAL_CONTEXTS, "SSN {}"), ("!##-##-####",)),
    (
        "national_id",
        ("SSN: {}", "social security number {} is"),
        ("!########", "!## ## ####"),
    ),
    (
        "iban",
        (*_NEUTRAL_CONTEXTS, "IBAN {} at"),
        ("^^## #### #### #### #### ##", "^^##^^^^" + "#" * 14, "^^" + "#" * 22),
    ),
    (
        "birth_date",
        ("born on {} in", "DOB: {}", "date of birth {}"),
        ("19##-0!-1#", "0!/2#/19##", "1#.0!.20##"),
    ),
    (
        "secret",
        _SECRET_CONTEXTS,
        (*_HEX_MASKS, "~~~~~~##", "^~~~~~~~~~", "*" * 11 + "#", "*" * 31 + "#"),
    ),
    (
        "secret",
        (*_NEUTRAL_CONTEXTS, "Bearer {}"),
        ("^^^^" + "&" * 15 + "#", "~~~_" + "*" * 35 + "#", "~~-" + "*" * 23 + "#"),
    ),
    (
        None,
        (*_NEUTRAL_CONTEXTS, *_NON_PII_CONTEXTS),
        ("!######", "!########", "!#########", "!###########", "!##############"),
    ),
    (
        None,
        _NON_PII_CONTEXTS,
        (
            "!##-###-####",
            "!##-##-####",
            "^^##^^^^####",
            "^^^-####-####-####",
            "!### #### #### ####",
        ),
    ),
    (
        None,
        (*_NEUTRAL_CONTEXTS, "on {} we", "updated: {}"),
        ("20##-0!-1#", "0!/2#/20##", "1#.0!.19##", "1#:3#:4#", "19##-20##"),
    ),
    (
        None,
        (*_NEUTRAL_CONTEXTS, "total {} EUR", "{} people"),
        ("! ### ###", "!#.###.###", "!##.######", "!# ## # ### ## #"),
    ),
    (
        None,
        (*_NEUTRAL_CONTEXTS, "version {}", "ISBN {}"),
        ("!.##.####", "!.#.##", "978-#-###-#####-#", "!##.!##.3##.###"),
    ),
    (None, (*_NEUTRAL_CONTEXTS, "commit {}", "checksum: {}"), _HEX_MASKS),
    (
        None,
        (*_NEUTRAL_CONTEXTS, "name: {}", 'class="{}"'),
        ("~~~~~~~", "^~~~~~~~~~", "~~~~~-~~~~~~-20##", "~~~~_~~~~~~~_~~~#"),
    ),
    (
        None,
        _NEUTRAL_CONTEXTS,
        (
            "https://~~~~~~.com/~~~~/~~~~~~~/####",
            "~~~~ at ~~~ dot ~~~~~~",
            "## @ #.##",
            "~" * 17 + "#",
        ),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, per_template: int = 8
) -> DataFrame:
    """Generate ``per_template`` rows of ``text`` and its PII ``spans`` for each combination of sentence and mask."""
    templates = [
        dict(zip(("kind", "mask", "lead", "tail"), (kind, mask, *sentence.split("{}"))))
        for kind, sentences, masks in TEMPLATES
        for sentence, mask in product(sentences, masks)
    ]
    template_array = array_literal(
        templates, "struct<kind: string, mask: string, lead: string, tail: string>"
    )
    alphabets = F.create_map(
        *[F.lit(item) for entry in ALPHABETS.items() for item in entry]
    )

    def fill_placeholder(character: Column, position: Column) -> Column:
        alphabet = alphabets[character]
        char_index = F.pmod(F.hash("id", "mask", "lead", position), F.length(alphabet))
        return F.coalesce(alphabet.substr(char_index + 1, F.lit(1)), character)

    value = F.array_join(F.transform(F.split("mask", ""), fill_placeholder), "")
    span = F.struct(
        "kind",
        F.length("lead").alias("start"),
        (F.length("lead") + F.length("mask")).alias("end"),
    )
    return (
        spark.range(per_template, numPartitions=1)
        .select("id", F.inline(template_array))
        .select(
            F.concat("lead", value, "tail").alias("text"),
            F.when(F.col("kind").isNotNull(), span).alias("span"),
        )
        .select("text", F.array_compact(F.array("span")).alias("spans"))
    )
