"""Small synthetic corpora and pure-Python text helpers."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from pixflock.bounded import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row n_words kept score predicted digest content count node group first removed spans ids length start "
    "sequence_id offset component_id leads left shard payload page rating _salt"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text(seed, count, vocabulary=5000):
    """Generate a text of ``count`` synthetic words."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    words = (
        random.Random(word_id).choices("abcdefghiklmnoprstuéü", k=3 + word_id % 7)
        for word_id in word_ids
    )
    return " ".join(map("".join, words))


def replace_words(text, seed, count):
    """Return ``text`` with ``count`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), count):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def edge_case_rows():
    """Return (doc_id, text) rows with nulls, blanks, ties, duplicate rows and IDs, unusual characters and long texts."""
    base = make_text(1, 120)
    passage = make_text(2, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (None, None),
        (None, make_text(3, 70)),
        (None, base),
        (4, base),
        (5, base),
        (6, base.replace(" ", "  ", 3)),
        (7, base.upper()),
        (-8, replace_words(base, 4, 1)),
        (9, make_text(5, 80)),
        (9, make_text(5, 80)),
        (10, make_text(6, 55)),
        (10, make_text(7, 55)),
        (11, f"{make_text(8, 40)} {passage}\n{make_text(9, 40)}"),
        (12, f"{passage}\r\n\r\n{make_text(10, 90)}\n"),
        (13, "one two"),
        (14, "One\ttwo "),
        (
            15,
            "😀 İstanbul ΟΔΟΣ e\u0301\u00a0x\u2003 y\u0085 \x1c z\0 <|endoftext|> it's  \n\n 日本語　 #*$%&|<>",
        ),
        (16, "again " * 3000),
        (17, "x" * 30_000),
        (18, "\n".join([make_text(11, 9)] * 8 + ["", "---", ""])),
        (2**63 - 1, make_text(12, 40_000)),
    ]


def documents(spark, rows, clashing=False, partitions=3):
    """Create a (doc_id, text) DataFrame. If ``clashing``, add columns that collide with the operators' own."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit(None if index % 2 else name).cast("string")
            for index, name in enumerate(CONFLICTING_COLUMNS)
        }
    )


def collect_multiset(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def nulls_last_key(doc_id):
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


def components(count, edges):
    """Return the smallest node ID in the connected component of each of ``count`` nodes."""
    parents = list(range(count))

    def find_root(node):
        return node if parents[node] == node else find_root(parents[node])

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low
    return list(map(find_root, range(count)))
