"""Generate labelled training examples from an unlabelled corpus.

Passages are labelled with the regex patterns. Synthetic values are then inserted between words: PII
in formats that the patterns miss, and hard negatives such as numbers and codes that only resemble PII.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    pmod,
    regexp_instr,
    substring,
    when,
    xxhash64,
)

from foliowatch.llm.common.batches import as_text, map_chunks
from foliowatch.llm.common.learning import sample_by_hash
from foliowatch.llm.pii.patterns import PII_KINDS, Span, find_pattern_spans
from foliowatch.llm.pii.spans import SPANS_TYPE, spans_to_arrow
from foliowatch.scratch import materialize

# Tagger predictions are not checksum-validated, so they use different labels from regex matches.
LEARNED_KINDS = tuple(f"{kind}_like" for kind in PII_KINDS)

PASSAGE_CHARACTERS = 240
INSERT_SHARE = 0.12

# Templates by PII type, with hard negatives under None. Placeholders: # is a digit, N a number up to 255,
# W a word from the passage, T a top-level domain, X a hex string and K an alphanumeric string.
SYNTHETIC_TEMPLATES: dict[str | None, tuple[str, ...]] = {
    "email_like": (
        "W@W.T",
        "W.W@W.T",
        "W_W#@W-W.T",
        "W.##@W#.W.T",
        "W[at]W[dot]T",
        "W.W(at)W.T",
        "W [at] W [dot] T",
        "W (at) W (dot) T",
    ),
    "ip_like": ("N.N.N.N", "N[.]N[.]N[.]N", "N.N.N[.]N"),
    "card_like": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone_like": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    None: (
        "N",
        "20##",
        "19##-20##",
        "(19##)",
        "20##-0#-1#",
        "1#.0#.20##",
        "1#/0#/20##",
        "1#:##:##",
        "#.#",
        "#.##.#",
        "$#,###.##",
        "#,###,###",
        "#.######",
        "N%",
        "[N]",
        "N, N, N",
        "N N N N",
        "######",
        "X",
        'W = "X"',
        "W_K",
        "K",
        "@W",
        "W.T",
        "https://W.W.T/W/N",
        "(W)",
    ),
}
# Context inserted immediately before and after a value. L is any letter.
PREFIX_TEMPLATES = ("", "", "", "", " ", "L ", "W: ", "W:", '"', "<")
SUFFIX_TEMPLATES = (
    " ",
    " ",
    " ",
    "  ",
    " L ",
    ", ",
    ". ",
    ".\n",
    "\n",
    "!! ",
    '" ',
    "> ",
)
# Long numbers that the patterns don't confirm may or may not be PII, so they are removed from the examples.
AMBIGUOUS_NUMBER = re.compile(r"\+?\b[0-9](?:[ ()./-]{0,2}[0-9]){8,}\b")


def build_labelled_passages(docs: DataFrame, max_passages: int = 3000) -> DataFrame:
    """Return ``text`` and ``spans`` for at most ``max_passages`` passages to use as tagger training data.

    Each document yields a few candidate passages, the first centred on its first digit or ``@``.
    """
    text = as_text("text")
    sample_hash = xxhash64("text", "choice")
    random_offset = pmod(
        xxhash64(sample_hash), greatest(length(text) - PASSAGE_CHARACTERS, lit(1))
    )
    anchored_offset = greatest(
        regexp_instr(text, lit("[0-9@]")) - PASSAGE_CHARACTERS // 2, lit(0)
    )
    start = (
        when(col("choice") == 0, anchored_offset).otherwise(random_offset).cast("int")
        + 1
    )
    passages_per_doc = max(1, min(16, max_passages // max(docs.count(), 1)))
    candidates_df = docs.select(
        "text", explode(lit(list(range(passages_per_doc)))).alias("choice")
    ).select(
        sample_hash.alias("draw"),
        substring(text, start, PASSAGE_CHARACTERS).alias("passage"),
    )
    seeded_passage = concat_ws(" ", "draw", "passage")
    examples = map_chunks(
        _build_examples, seeded_passage, f"struct<text: string, spans: {SPANS_TYPE}>"
    )
    sample_df = materialize(
        sample_by_hash(candidates_df, max_passages, "draw"), "passages"
    )
    return sample_df.select(examples.alias("example")).select("example.*")


def _build_examples(seeded_passages: pa.Array) -> pa.Array:
    pairs = (
        seeded_passage.partition(" ")[::2]
        for seeded_passage in seeded_passages.to_pylist()
    )
    texts, spans = zip(
        *(_build_example(passage, random.Random(seed)) for seed, passage in pairs)
    )
    return pa.StructArray.from_arrays(
        [pa.array(texts), spans_to_arrow(spans)], ["text", "spans"]
    )


def _build_example(passage: str, rng: random.Random) -> tuple[str, list[Span]]:
    words = re.findall(r"[^\W\d_]{2,14}", passage) or ["name"]
    text, spans = "", []
    for kind, part in _split_labelled_parts(passage):
        parts = [(kind, part)]
        if kind is None and part.isspace() and rng.random() < INSERT_SHARE:
            synthetic_kind = rng.choice([*SYNTHETIC_TEMPLATES, None])
            template_groups = (
                PREFIX_TEMPLATES,
                SYNTHETIC_TEMPLATES[synthetic_kind],
                SUFFIX_TEMPLATES,
            )
            prefix, value, suffix = (
                _fill_template(rng.choice(templates), words, rng)
                for templates in template_groups
            )
            parts += [(None, prefix), (synthetic_kind, value), (None, suffix)]
        for label, segment in parts:
            if label:
                spans.append(Span(label, len(text), len(text) + len(segment)))
            text += segment
    return (
        _trim_to_spans(text, spans) if spans and rng.random() < 0.2 else (text, spans)
    )


def _trim_to_spans(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """Trim text before the first span and after the last, since real texts may begin or end with a span."""
    offset = spans[0].start
    return text[offset : spans[-1].end], [
        Span(kind, start - offset, end - offset) for kind, start, end in spans
    ]


def _split_labelled_parts(passage: str) -> list[tuple[str | None, str]]:
    """Split a passage into regex matches labelled by PII type, and unlabelled words and whitespace."""

    def split_unlabelled(text: str) -> list[tuple[None, str]]:
        return [
            (None, part) for part in re.split(r"(\s+)", AMBIGUOUS_NUMBER.sub("", text))
        ]

    parts, cursor = [], 0
    for kind, start, end in sorted(
        find_pattern_spans(passage), key=lambda span: span.start
    ):
        while kind == "email" and start > cursor and passage[start - 1].isalnum():
            start -= 1
        if start >= cursor:
            parts += [
                *split_unlabelled(passage[cursor:start]),
                (f"{kind}_like", passage[start:end]),
            ]
            cursor = end
    return parts + split_unlabelled(passage[cursor:])


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "L": lambda: rng.choice(string.ascii_letters),
        "W": lambda: rng.choice(words),
        "T": lambda: rng.choice(["com", "org", "net", "de", "fr", "co.uk"]),
        "X": lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(8, 40))),
        "K": lambda: "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(8, 32))
        ),
    }
    return "".join(
        generators[character]() if character in generators else character
        for character in template
    )
