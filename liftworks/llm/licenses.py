"""License detection as an exact set-similarity join, using only DataFrame operations.

A text block matches a template when it contains enough of the template's distinct tokens. Tokens are
word bigrams by default, so a paragraph that merely contains a notice's words in scattered positions
does not match.

Tokens are sorted by ascending block frequency across the corpus. A block that contains none of a
template's first few tokens cannot reach the threshold, so only those are indexed (prefix filter).
Length and positional filters prune further, and the remaining candidates are verified
(Xiao et al., 2008). None of the filters produces false negatives.

Words are sequences of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Blocks
are split at blank lines and at line breaks that follow the end of a sentence, so wrapped sentences
stay intact.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftworks.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from liftworks.sources.workspace import checkpoint_as_table

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Capped because the templates are broadcast and a count per token is collected to the driver.
_MAX_TEMPLATE_TOKENS = 1_000_000


class _Template(NamedTuple):
    label: str
    tokens: set[str]
    needed: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    threshold: float = 0.8,
    shingle_size: int = 2,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect licenses in each document, scanning the text once and never shuffling it.

    Returns one row per document with:

    - the document id and `n_words`;
    - `mentions (word, label)`: the zero-based word offset of each occurrence of one of the `phrases`;
    - `matches (block, label, containment)`: each pair of block (zero-based index) and template whose
      containment is at least `threshold`;
    - `labels`: the sorted, distinct labels from both lists;
    - `score`: the highest containment among the matches, or 0 if there are none.

    Text with no words yields empty lists. Rows with duplicate or null ids each get their own result.
    A template with fewer than `shingle_size` words has no tokens and never matches.
    """
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and token_words positive"
        )
    token_sets = [
        (label, _build_shingles(text, shingle_size))
        for label, texts in templates.items()
        for text in texts
    ]
    template_specs = [
        _Template(label, tokens, math.ceil(round(threshold * len(tokens), 9)))
        for label, tokens in token_sets
        if tokens
    ]
    if sum(len(template.tokens) for template in template_specs) > _MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"scan for at most {_MAX_TEMPLATE_TOKENS} tokens of templates at a time"
        )
    vocabulary = sorted(
        {token for template in template_specs for token in template.tokens}
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scanned = checkpoint_as_table(_scan(texts, vocabulary, shingle_size, phrases))

    blocks = scanned.select("doc", F.posexplode("blocks").alias("block", "tokens"))
    matches = _containment_join(
        blocks, template_specs, _sort_tokens_by_frequency(blocks, vocabulary)
    )
    match = F.struct("block", "label", "containment")
    matches_per_doc = matches.groupBy("doc").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )

    joined = (
        scanned.drop("blocks")
        .join(matches_per_doc, "doc", "left")
        .withColumn("matches", F.coalesce("matches", F.array()))
    )
    return joined.select(
        F.col("id").alias(id_col),
        "n_words",
        "mentions",
        "matches",
        F.sort_array(F.array_union("mentions.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_ASCII_LOWER))


def _build_shingles(text: str, shingle_size: int) -> set[str]:
    words = _split_words(text)
    return {
        " ".join(words[start : start + shingle_size])
        for start in range(len(words) - shingle_size + 1)
    }


def _json_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _scan(
    texts: DataFrame,
    vocabulary: list[str],
    shingle_size: int,
    phrases: Mapping[str, str],
) -> DataFrame:
    """Count words, find phrase mentions, and reduce each block to its tokens in the template vocabulary."""
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    blocks = F.transform(
        F.split(lowercased, _BLOCK_END_PATTERN),
        lambda block: F.regexp_extract_all(block, F.lit(_WORD_PATTERN), 0),
    )
    tokenized = texts.select("id", blocks.alias("blocks")).withColumn(
        "words", F.flatten("blocks")
    )
    tokenized = tokenized.withColumn("spaced", F.array_join("words", " "))
    phrase_mentions = [
        _find_mentions(words, label)
        for phrase, label in phrases.items()
        if (words := _split_words(phrase))
    ]
    mentions = F.concat(
        _json_literal([], "array<struct<word: long, label: string>>"), *phrase_mentions
    )
    first_words = sorted({token.split(" ")[0] for token in vocabulary})

    def extract_template_tokens(block: Column) -> Column:
        def token_at(word: Column, start: Column) -> Column:
            next_words = (
                F.get(block, start + offset) for offset in range(1, shingle_size)
            )
            return F.when(word.isin(first_words), F.concat_ws(" ", word, *next_words))

        return F.array_distinct(
            F.filter(F.transform(block, token_at), lambda token: token.isin(vocabulary))
        )

    return tokenized.select(
        F.monotonically_increasing_id().alias("doc"),
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(mentions).alias("mentions"),
        F.transform("blocks", extract_template_tokens).alias("blocks"),
    )


def _find_mentions(phrase: list[str], label: str) -> Column:
    words = F.col("words")
    offsets = F.sequence(F.lit(0), F.size(words) - 1)
    starts = F.filter(
        offsets, lambda offset: F.slice(words, offset + 1, len(phrase)) == F.lit(phrase)
    )
    mentions = F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("word"), F.lit(label).alias("label")
        ),
    )
    return F.when(F.col("spaced").contains(" ".join(phrase)), mentions).otherwise(
        F.array()
    )


def _sort_tokens_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the template tokens by the number of blocks that contain them, rarest first."""
    counts = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda token: counts.get(token, 0))


def _containment_join(
    blocks: DataFrame, template_specs: Sequence[_Template], token_order: list[str]
) -> DataFrame:
    """Return `(doc, block, label, containment)` wherever a block contains at least `needed` of a template's tokens."""
    rank_by_token = {token: rank for rank, token in enumerate(token_order, 1)}
    rows = [
        {
            "template": template_id,
            "label": label,
            "needed": min_overlap,
            "template_ranks": sorted(map(rank_by_token.get, tokens)),
        }
        for template_id, (label, tokens, min_overlap) in enumerate(template_specs)
    ]
    schema = "array<struct<template: int, label: string, needed: int, template_ranks: array<long>>>"
    templates = blocks.sparkSession.range(1, numPartitions=1).select(
        F.inline(_json_literal(rows, schema))
    )

    def explode_prefix(ranks_col: str, min_overlap: Column | int) -> Column:
        return F.posexplode(F.slice(ranks_col, 1, F.size(ranks_col) - min_overlap + 1))

    prefix_index = templates.select(
        "template",
        "needed",
        F.size("template_ranks").alias("template_size"),
        explode_prefix("template_ranks", F.col("needed")).alias("template_at", "rank"),
    )
    # Most blocks are too short for any template or contain no indexed token, so drop them before sorting tokens.
    global_min_overlap = min(
        (template.needed for template in template_specs), default=1
    )
    prefixes = (
        sorted(tokens, key=rank_by_token.get)[: len(tokens) - min_overlap + 1]
        for _, tokens, min_overlap in template_specs
    )
    indexed_tokens = sorted(set().union(*prefixes))
    eligible_blocks = blocks.filter(
        (F.size("tokens") >= global_min_overlap)
        & F.exists("tokens", lambda token: token.isin(indexed_tokens))
    )
    ranks = F.sort_array(
        F.transform(
            "tokens",
            lambda token: F.array_position(
                _json_literal(token_order, "array<string>"), token
            ),
        )
    )
    probes = eligible_blocks.select("doc", "block", ranks.alias("ranks"))
    probes = probes.select(
        "*", explode_prefix("ranks", global_min_overlap).alias("at", "rank")
    )

    block_suffix_len = F.size("ranks") - F.col("at") - 1
    template_suffix_len = F.col("template_size") - F.col("template_at") - 1
    candidates = (
        probes.join(F.broadcast(prefix_index), "rank")
        # Length filter: from this token onward, the block must have enough tokens to reach the minimum overlap.
        .filter(1 + block_suffix_len >= F.col("needed"))
        .groupBy("doc", "block", "ranks", "template", "needed")
        .agg(
            F.count("*").alias("shared"),
            F.min(F.least(block_suffix_len, template_suffix_len)).alias("rest"),
        )
        # Positional filter: after the last shared prefix token, the shorter suffix bounds any further overlap.
        .filter(F.col("shared") + F.col("rest") >= F.col("needed"))
    )
    overlap = F.size(F.array_intersect("ranks", "template_ranks"))
    verified = candidates.join(F.broadcast(templates), ["template", "needed"]).filter(
        overlap >= F.col("needed")
    )
    return verified.select(
        "doc",
        "block",
        "label",
        (overlap / F.size("template_ranks")).alias("containment"),
    )
