"""Synthetic test texts and pure-Python reference implementations."""

import random
import re
import string

from tests.support import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "Äpfel äpfel ÄPFEL non\xa0breaking\u2003spaces \x00 nul\x00",
    "漢字 🙂🙂 e\u0301 \x1c\x85",
    "x" * 70_000,
    "again " * 300,
]


def generate_words(seed, length):
    """Generate a list of random words. Different seeds produce no shared n-grams."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éß"
    return ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(length)]


def replace_tokens(tokens, positions, prefix="edit"):
    return [
        f"{prefix}{i}" if i in positions else token for i, token in enumerate(tokens)
    ]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def runs(tokens, n):
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def make_documents_df(spark, texts):
    """Build a (doc_id, text) DataFrame from strings or token lists, with IDs starting at 0."""
    documents = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return make_df(spark, "doc_id long, text string", enumerate(documents))


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}
