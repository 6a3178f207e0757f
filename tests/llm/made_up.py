"""A small synthetic test corpus. Credentials are randomly generated, and low-quality text is intentional."""

from __future__ import annotations

import math
import random
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wö".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, num_lines: int = 3, max_words: int = 40) -> str:
    return "\n".join(
        " ".join(words(rng, rng.randint(max_words // 2, max_words))).capitalize() + "."
        for _ in range(num_lines)
    )


def generate_junk_text(rng: random.Random) -> str:
    tokens = words(rng, rng.randint(30, 90))
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(tokens[:1] * 60),
            "### ".join(tokens),
        ]
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int = 1) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = words(rng, 1)[0]
    return " ".join(tokens)


def generate_random_text(
    rng: random.Random,
    length: int,
    alphabet: str = string.ascii_letters + string.digits,
) -> str:
    return "".join(rng.choices(alphabet, k=length))


def generate_corpus() -> dict[str, list[tuple]]:
    """Generate typical and edge-case rows for every table."""
    rng = random.Random(5)
    items = [" ".join(words(rng, length)) for length in (30, 30, 12, 10, 9, 3)]
    items += [items[0], " ".join(items[1].split()[5:20]), "Solo", "?!", "", None]
    long_text = generate_prose(rng, 10, 150)
    fake_key = generate_random_text(rng, 40, "0123456789abcdef")
    texts = [
        *(generate_prose(rng) for _ in range(150)),
        *[long_text] * 4,
        *(replace_random_words(rng, long_text) for _ in range(12)),
        *(
            f"{generate_prose(rng, 2)} {item.upper()}, {generate_prose(rng, 1)}"
            for item in items[:6]
        ),
        f"{generate_prose(rng, 1)} {' '.join(items[1].split()[3:16])} {generate_prose(rng, 1)}",
        f"{generate_prose(rng, 1)} {' '.join(items[1].split()[3:12])} {generate_prose(rng, 1)} solo",
        generate_prose(rng, 600, 80),
        "x" * 30_000,
        *(
            None,
            None,
            "",
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "One two",
            "a\x00b\x1fc\u00a0d\u2003 e\u0085 f",
            "日本語 の 文 。",
        ),
        f'😀 é token = "{fake_key}" AKIA{"Q7" * 8} AKIA123 PassWord:abc12 api_key\' : \'ab/cd+ef= {fake_key[:23]}',
        "token: token: abcdefg, \u017fecret=abcdefgh, to\u212aen=abcdefgh, secret\t=abcdefgh, APIKEY=password=hunter22",
        "CC-BY cc by by cc\nby. The Apache License and the MIT-license; GNU General Public\nLicense.",
        "xcc by mit licenses",
        "It's  here <|endoftext|>  <|endoftext|>, don't.\r\n\n  Two.. ,,a,b.c \u3000 é\n",
    ]
    num_high_quality = len(texts)
    texts += [generate_junk_text(rng) for _ in range(60)]
    sources = ["hot"] * 6 + ["a", "B", "é", "😀", "\uffff", "", None]
    doc_ids = rng.sample(range(-50, 10**4), len(texts) - 1) + [2**62]
    documents = [
        (
            doc_id,
            text,
            rng.choice(["en", "en", "de", None]),
            rng.choice(sources),
            text and len(text) or None,
        )
        for doc_id, text in zip(doc_ids, texts, strict=True)
    ]
    documents.append((10**5, None, "en", "only empty", 0))
    labels = [
        (doc_id, rng.choice([int(index < num_high_quality)] * 9 + [None]))
        for index, doc_id in enumerate(doc_ids)
    ]

    shared_vector = [rng.gauss(0, 0.3) for _ in range(8)]
    vectors = [
        shared_vector if rng.random() < 0.33 else [rng.gauss(0, 0.3) for _ in range(8)]
        for _ in range(400)
    ]
    edge_cases = {
        0: None,
        50: [0.0] * 8,
        100: [math.nan] * 8,
        150: shared_vector,
        3: [None] * 8,
        4: [math.inf] * 8,
        200: [-9.0] * 8,
    }
    embeddings = [
        (vec_id, edge_cases.get(vec_id, vector))
        for vec_id, vector in enumerate(vectors, -50)
    ]
    return {
        "documents": documents,
        "labels": labels,
        "benchmark": list(enumerate(items, 7)),
        "embeddings": embeddings,
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as three Parquet files. Tables missing from `tables` are written with no rows."""
    for table_name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema, row, strict=True)) for row in tables.get(table_name, [])
        ]
        (output_dir / f"{table_name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], pa.schema(schema))
            pq.write_table(
                table, output_dir / f"{table_name}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def generate_clustered_fingerprints(rng: random.Random) -> list[int]:
    """Generate distinct signed 64-bit fingerprints: pairs at each small Hamming distance, plus one dense cluster."""

    def flip_random_bits(value: int, bits: range, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, range(64), index % 8)
            for index, centre in enumerate(centres)
        ),
    }
    fingerprints |= {
        flip_random_bits(0, range(3, 64, 4), rng.randint(0, 5)) for _ in range(150)
    }
    return [value - 2**64 * (value >> 63) for value in sorted(fingerprints)]
