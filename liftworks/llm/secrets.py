"""Detect credentials in text using regex rules and learned formats.

The rules match secrets with a recognizable keyword or pattern. To detect the rest, a probabilistic
automaton is learned for each labeled format, secret or harmless. All long tokens are candidates, as
are shorter tokens that are not plain words, down to the length of the shortest training secret. A
candidate is flagged if it is much more likely under a secret format than under any harmless format.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from liftworks.functions.rows import record
from liftworks.llm.format_automata import ALPHABET, FormatAutomata, learn_automaton
from liftworks.llm.format_examples import generate_seed_examples
from liftworks.llm.frames import (
    bounded_slices,
    broadcast_model,
    map_texts,
    pack_row,
    unpack_row,
)
from liftworks.sources.readers import create_local_df

# Rule name -> (pattern, capture group containing the secret, minimum length of that group).
_RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.A | re.I,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
RULE_KINDS = tuple(_RULES)

_LONG_TOKEN_LENGTH = 16
_PLAIN_WORD_PATTERN = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "bits": pa.float64(),
        }
    )
)
_BYTES_PER_BATCH = 2_000_000
_MAX_FORMATS = 256


@dataclass(frozen=True)
class SecretFormats:
    """Format models returned by `learn_formats`. `shortest` is the length of the shortest training secret."""

    secret: FormatAutomata
    harmless: FormatAutomata
    shortest: int = _LONG_TOKEN_LENGTH


def common_format_examples(spark: SparkSession, per_format: int = 500) -> DataFrame:
    """Generate random labeled examples `(format, is_secret, value)` of widely used formats."""
    return create_local_df(
        spark,
        generate_seed_examples(per_format),
        "format string, is_secret boolean, value string",
    )


def label_by_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Extract labeled examples from the corpus, so its formats can be detected even where no rule matches.

    Tokens matched by a rule, however short, are labeled as secrets of the format `<rule>_value`. Long
    plain words are labeled harmless, and a plain word is never labeled secret, whatever precedes it.
    """
    return_type = "array<struct<format: string, is_secret: boolean, value: string>>"
    return docs.select(
        map_texts(_label_tokens, return_type, F.col(text_col)).alias("found")
    ).select(F.inline("found"))


def learn_formats(
    examples: DataFrame, max_examples: int = 1000, max_length: int = 200
) -> SecretFormats:
    """Run a Spark job to learn an automaton for each of up to 256 formats in `(format, is_secret, value)`.

    To bound task size, each format is learned from a hash-based sample of at most `max_examples`
    distinct values of up to `max_length` characters. Rows containing nulls and values with
    characters outside the candidate alphabet are ignored.
    """
    valid = examples.select("format", "is_secret", "value").dropna()
    valid = valid.where(
        F.col("value").rlike(rf"\A[{re.escape(ALPHABET)}]{{1,{max_length}}}\z")
    ).distinct()
    row_num = F.row_number().over(
        Window.partitionBy("format", "is_secret").orderBy(F.xxhash64("value"), "value")
    )
    sample = valid.withColumn("place", row_num).where(F.col("place") <= max_examples)
    schema = "format string, is_secret boolean, shortest long, moves array<int>, bits array<double>"
    automata = sample.groupBy("format", "is_secret").applyInArrow(_learn_format, schema)
    rows = automata.orderBy("format").limit(_MAX_FORMATS + 1).collect()
    if len(rows) > _MAX_FORMATS or {row.is_secret for row in rows} != {True, False}:
        raise ValueError(
            f"the examples must hold secret and harmless formats, at most {_MAX_FORMATS} in all"
        )
    by_label = (
        {row["format"]: (row.moves, row.bits) for row in rows if row.is_secret == label}
        for label in (True, False)
    )
    return SecretFormats(
        *map(FormatAutomata, by_label),
        min(row.shortest for row in rows if row.is_secret),
    )


def scan_secrets(
    docs: DataFrame,
    formats: SecretFormats,
    min_bits: float = 8.0,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column of `(kind, start, end, bits)` spans, sorted by start offset.

    Offsets are in code points, end exclusive. Each rule emits its leftmost non-overlapping matches,
    with the rule name as `kind` and null `bits`. A candidate is reported as `format_<name>` for its
    most likely secret format if the log-likelihood ratio against every harmless format is at least
    `min_bits`. Spans of different kinds may overlap; rule matches sort first at the same offset.
    Null or empty text yields an empty list.

    An assignment's span covers only its value, which is what `redact` should mask. With
    `whole_matches`, the span starts at the keyword.
    """
    broadcast_formats = broadcast_model(docs.sparkSession, formats)

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans = []
        for chunk in bounded_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
        ):
            decoded = [raw.decode(errors="replace") for raw in texts[chunk].to_pylist()]
            spans += _find_secret_spans(
                decoded, broadcast_formats.value, min_bits, whole_matches
            )
        return pa.array(spans, _SPANS_TYPE)

    secrets = F.arrow_udf(scan_batch, from_arrow_type(_SPANS_TYPE))(
        F.coalesce(text_col, F.lit("")).cast("binary")
    )
    return unpack_row(pack_row(docs, secrets=secrets), secrets=F.col("secrets"))


def redact(text: Column, secrets: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace the spans from `scan_secrets` with the placeholder, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        segment = F.concat(
            text.substr(acc["end"] + 1, span["start"] - acc["end"]), F.lit(placeholder)
        )
        suffix = F.when(span["start"] >= acc["end"], segment).otherwise("")
        return record(
            {
                "text": F.concat(acc["text"], suffix),
                "end": F.greatest(acc["end"], span["end"]),
            }
        )

    initial = record({"text": "", "end": 0})
    return F.aggregate(
        secrets,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def _find_rule_spans(
    text: str, whole_matches: bool = False
) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in _RULES.items():
        matches = (
            match for match in pattern.finditer(text) if len(match[group]) >= min_length
        )
        yield from (
            (kind, *match.span(0 if whole_matches else group)) for match in matches
        )


def _candidate_pattern(min_length: int) -> re.Pattern:
    """Build a regex for long tokens and non-word tokens of at least `min_length` characters, excluding padding."""
    alnum = "[A-Za-z0-9]"
    inner = "[A-Za-z0-9+/_.-]"
    max_short = _LONG_TOKEN_LENGTH - 1
    short_word = rf"(?:[A-Za-z][a-z]{{,{max_short - 1}}}|[A-Z]{{1,{max_short}}})(?![+/_.-]*{alnum})"
    not_short_word = f"(?!{short_word})" if min_length < _LONG_TOKEN_LENGTH else ""
    min_inner = max(min(min_length, _LONG_TOKEN_LENGTH) - 2, 0)
    return re.compile(
        rf"(?<!{alnum}){not_short_word}{alnum}{inner}{{{min_inner},}}{alnum}={{0,2}}"
    )


_LONG_CANDIDATE = _candidate_pattern(_LONG_TOKEN_LENGTH)
_ANY_CANDIDATE = _candidate_pattern(0)


def _label_tokens(raw: bytes) -> list[tuple[str, bool, str]]:
    text = raw.decode(errors="replace")
    spans = _find_rule_spans(text)
    matched = (
        (kind, value)
        for kind, start, end in spans
        for value in _ANY_CANDIDATE.findall(text[start:end])
    )
    secret = {
        (f"{kind}_value", True, value)
        for kind, value in matched
        if not _PLAIN_WORD_PATTERN.fullmatch(value)
    }
    harmless = {
        ("word", False, value)
        for value in _LONG_CANDIDATE.findall(text)
        if _PLAIN_WORD_PATTERN.fullmatch(value)
    }
    return list(secret | harmless)


def _learn_format(examples: pa.Table) -> pa.Table:
    values = examples["value"].to_pylist()
    transitions, bits = learn_automaton(values)
    result = examples.select(["format", "is_secret"]).slice(0, 1)
    min_length = min(len(value.rstrip("=")) for value in values)
    result = result.append_column("shortest", pa.array([min_length]))
    return result.append_column("moves", pa.array([transitions.ravel()])).append_column(
        "bits", pa.array([bits.ravel()])
    )


def _find_secret_spans(
    texts: Sequence[str], formats: SecretFormats, min_bits: float, whole_matches: bool
) -> list[list[tuple]]:
    spans_by_doc = [
        [(*span, None) for span in _find_rule_spans(text, whole_matches)]
        for text in texts
    ]
    pattern = _candidate_pattern(formats.shortest)
    candidates = [
        (spans, match)
        for spans, text in zip(spans_by_doc, texts, strict=True)
        for match in pattern.finditer(text)
    ]
    values = [match[0] for _, match in candidates]
    secret_bits = formats.secret.bits(values)
    log_ratios = formats.harmless.bits(values).min(axis=1) - secret_bits.min(axis=1)
    for index in (log_ratios >= min_bits).nonzero()[0]:
        spans, match = candidates[index]
        spans.append(
            (
                f"format_{formats.secret.names[secret_bits[index].argmin()]}",
                *match.span(),
                log_ratios[index],
            )
        )
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_doc]
