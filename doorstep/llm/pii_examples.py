"""Generate synthetic labelled examples for training the PII model on unannotated corpora.

Each example embeds a synthetic value, or a hard negative such as a date or an order number, in a corpus
passage, preceded by a personal cue, a technical cue or no cue. Training therefore needs no real PII.
"""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    pmod,
    replace,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from doorstep.llm.columns import null_to_empty, seeded_fraction
from doorstep.llm.pii_candidates import (
    PERSONAL_CUES,
    TECHNICAL_CUES,
    extract_digits,
    luhn_remainder,
)
from doorstep.operators.rows import with_columns_evaluated_once


class PiiLevel(IntEnum):
    """How strongly a format indicates PII. A personal cue adds one level, and a technical cue subtracts one."""

    NEVER = 0
    IF_ANNOUNCED = 1
    UNLESS_DENIED = 2
    ALWAYS = 3


# Entries are (template, kind, PII level).
# Placeholders: # is a digit, ~ a letter, ^ a hexadecimal digit and ! the Luhn check digit.
FORMATS = (
    ("~~~~.~~~##@~~~~~.example", "email", PiiLevel.ALWAYS),
    ("~~~~~ [at] ~~~~~~ [dot] example", "masked_email", PiiLevel.ALWAYS),
    ("~~~.~~~~(at)~~~~.example", "masked_email", PiiLevel.ALWAYS),
    ("1##.##.1##.##", "ip", PiiLevel.UNLESS_DENIED),
    ("##.1##.#.1##", "ip", PiiLevel.UNLESS_DENIED),
    ("2001:db8:^^^^:^^^:^^^^:^^:^^^^:^^^^", "ipv6", PiiLevel.ALWAYS),
    ("2001:db8::^^^^:^^^", "ipv6", PiiLevel.ALWAYS),
    ("4### #### #### ###!", "card", PiiLevel.ALWAYS),
    ("37## ###### ####!", "card", PiiLevel.ALWAYS),
    ("5##############!", "card", PiiLevel.UNLESS_DENIED),
    ("34############!", "card", PiiLevel.UNLESS_DENIED),
    ("################", "card", PiiLevel.IF_ANNOUNCED),
    ("####-####-####-####", "card", PiiLevel.IF_ANNOUNCED),
    ("+## ### ### ####", "phone", PiiLevel.ALWAYS),
    ("+1 (###) 555-####", "phone", PiiLevel.ALWAYS),
    ("(###) 555-####", "local_phone", PiiLevel.UNLESS_DENIED),
    ("###-555-####", "local_phone", PiiLevel.UNLESS_DENIED),
    ("###.555.####", "local_phone", PiiLevel.UNLESS_DENIED),
    ("0## #### ####", "local_phone", PiiLevel.UNLESS_DENIED),
    ("0# ## ## ## ##", "local_phone", PiiLevel.UNLESS_DENIED),
    ("0###/#######", "local_phone", PiiLevel.UNLESS_DENIED),
    ("7#########", "local_phone", PiiLevel.IF_ANNOUNCED),
    ("555-####", "local_phone", PiiLevel.IF_ANNOUNCED),
    ("###-##-####", "national_id", PiiLevel.UNLESS_DENIED),
    ("### ## ####", "national_id", PiiLevel.IF_ANNOUNCED),
    ("DE## #### #### #### #### ##", "iban", PiiLevel.ALWAYS),
    ("ES######################", "iban", PiiLevel.ALWAYS),
    ("20##-0#-1#", "date", PiiLevel.NEVER),
    ("1#.0#.19##", "date", PiiLevel.NEVER),
    ("19##-20##", "years", PiiLevel.NEVER),
    ("1#:3#:4#", "time", PiiLevel.NEVER),
    ("17###########", "time", PiiLevel.NEVER),
    ("######", "amount", PiiLevel.NEVER),
    ("####.##", "amount", PiiLevel.NEVER),
    ("1## ### ###", "amount", PiiLevel.NEVER),
    ("+#.##", "amount", PiiLevel.NEVER),
    ("3##.#.####.##", "version", PiiLevel.NEVER),
    ("978-#-##-######-#", "book", PiiLevel.NEVER),
    ("########################", "parcel", PiiLevel.NEVER),
)

_PASSAGE_CHARACTERS = 60
_PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "0123456789abcdef",
}


def generate_synthetic_examples(
    docs: DataFrame,
    *,
    examples: int = 6_000,
    passages: int = 1_000,
    seed: int = 0,
    text_column: str = "text",
) -> DataFrame:
    """Generate `examples` rows, each with a `text`, one span's `start` and `end`, and its `kind` (null if not PII).

    The surrounding context is sampled from at most `passages` documents. An empty corpus provides none.
    """
    text = col(text_column)
    sample_key = seeded_fraction(seed, text)
    passage = substring(
        text, floor(seeded_fraction(seed + 1, text) * length(text)), _PASSAGE_CHARACTERS
    )
    presample = docs.filter(sample_key * docs.count() < 2 * passages)
    sample = (
        presample.select(sample_key.alias("lot"), passage.alias("passage"))
        .distinct()
        .orderBy("lot")
        .limit(passages)
    )
    example_rows = sample.agg(
        sort_array(collect_list("passage")).alias("passages")
    ).withColumn("number", explode(sequence(lit(1), lit(examples))))

    def choose(choices: Column, salt: Column | str) -> Column:
        hash_value = xxhash64(lit(seed), "number", lit(salt))
        return get(
            choices, pmod(hash_value, greatest(size(choices), lit(1))).cast("int")
        )

    alphabets = create_map(
        *(
            lit(item)
            for char, alphabet in _PLACEHOLDER_ALPHABETS.items()
            for item in (char, alphabet)
        )
    )

    def fill_placeholder(char: Column, index: Column) -> Column:
        return coalesce(choose(split(try_element_at(alphabets, char), ""), index), char)

    template, kind, level = (
        choose(lit(list(column)), "format") for column in zip(*FORMATS)
    )
    polarity = choose(lit([-1, 0, 1]), "hint")
    cue = when(polarity > 0, choose(lit(PERSONAL_CUES), "cue")).when(
        polarity < 0, choose(lit(TECHNICAL_CUES), "cue")
    )
    cue_phrase = concat(cue, choose(lit(["", ":", " no."]), "ending"))
    generated_columns = {
        "lead": concat_ws(" ", choose(col("passages"), "before"), cue_phrase),
        "filled": array_join(transform(split(template, ""), fill_placeholder), ""),
        "rest": null_to_empty(choose(col("passages"), "after")),
        "kind": when(level + polarity >= PiiLevel.UNLESS_DENIED, kind),
    }
    check_digit = (
        10 - luhn_remainder(concat(extract_digits(col("filled")), lit("0")))
    ) % 10
    value = replace("filled", lit("!"), check_digit.cast("string"))
    return with_columns_evaluated_once(example_rows, generated_columns).select(
        concat_ws(" ", "lead", value, "rest").alias("text"),
        (length("lead") + 1).alias("start"),
        (length("lead") + 1 + length("filled")).alias("end"),
        "kind",
    )
